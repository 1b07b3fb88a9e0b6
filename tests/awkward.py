"""Small, fully synthetic test tables with a high proportion of edge-case values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from payrisk.sources.schemas import SCHEMAS

SHOPS = [f"B{number}" for number in range(1, 41)] + [
    "",
    "b2",
    "B3 ",
    "Bé",
    "B\U0001f600",
    "BＡ",
]
INVALID_IDS = [None, "", " ", "b1", "B-4", "5", "B999", "B1\n", "ß6"]
AMOUNTS = [
    *[
        None,
        "",
        ",",
        " ",
        "NaN",
        "Rs 40",
        "1e3",
        "12\n",
        "\t12",
        "1 2",
        "--5",
        "1.2.3",
        "١٢",
        "+",
        ".",
    ],
    *[
        "0",
        "-0.005",
        ".5",
        "5.",
        "+7",
        " 1,23,456.785 ",
        "-2500",
        "30000",
        "30000.01",
        "0" * 50 + "9",
    ],
    *["9999999999999999.99", "9999999999999999.995", "9" * 22, "9" * 45],
]
DATES = [
    *[
        None,
        "",
        " ",
        "soon",
        "2017-02-30",
        "2017-11-05 24:00:00",
        "2017-11-05T10:00:00",
        "2017-11-05\n",
    ],
    *[
        "0000-01-01",
        "17-11-05",
        "31/31/2017",
        "1-Foo-17",
        "5-November-2017",
        "1/2/17",
        "2017-3-31",
    ],
    *[
        "2017-04-01",
        "2017-10-28",
        "2017-10-29",
        "3/4/2017",
        "13/4/2017",
        " 9-NOV-17 ",
        "29-feb-2016",
    ],
    *[
        "2017-11-28 23:59:59",
        "2017-9-1 0:0:0",
        "2017-12-25",
        "1500-02-28",
        "9999-12-31",
        "2016-05-20",
    ],
]
DAY_COUNTS = [
    None,
    "",
    "0",
    "1",
    "2",
    "3 days",
    "2-3 days",
    "-3",
    "same day",
    "400",
    "9" * 18,
    "9" * 19,
]
REASONS = [
    *[
        None,
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        "",
        " ",
        "NA",
        "Other Reasons",
        "ÉCHEC",
        "échec ",
    ],
    *[
        "INSUFFICIENT FUNDS",
        "funds insufficient",
        "ExCeEdEd",
        "Post dated",
        "Refer to\ndrawer",
        "others",
    ],
]
PHONES = [
    None,
    "",
    "n/a",
    "000",
    "555-0100",
    "(555) 0100",
    *(f"555-01{number:02}" for number in range(1, 40)),
]


def generate_edge_case_tables(seed):
    """Generate random edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_edge_case(edge_cases, default, probability=0.25):
        return choice(edge_cases) if rng.random() < probability else default

    def random_shop_id():
        return maybe_edge_case(INVALID_IDS, maybe_edge_case(["B1"], choice(SHOPS)), 0.1)

    def random_date():
        return date(2017, 11, 28) - timedelta(days=rng.randrange(choice([12, 70, 400])))

    def random_timestamp(day):
        time_of_day = choice(
            [timedelta(), timedelta(hours=9), timedelta(days=1, microseconds=-1)]
        )
        return maybe_edge_case(
            [None], datetime(day.year, day.month, day.day) + time_of_day, 0.1
        )

    def random_amount():
        return maybe_edge_case(AMOUNTS, str(rng.randrange(1, 40) * 500))

    def random_units():
        return maybe_edge_case([None, 1, 2, 9, -1], 0, 0.15)

    def random_cheque_number():
        return maybe_edge_case(
            [None, "", "000", "cash", "#0 07"], str(rng.randrange(5, 9))
        )

    def random_address():
        address_type = choice(["SHIPPING"] * 4 + ["shipping", "BILLING", None])
        locality = choice(["L1", "L1", "l1", "", None])
        return maybe_edge_case(
            [None], {"addresstype": address_type, "addresslocality": locality}, 0.1
        )

    def random_legacy_value(column):
        flag_values = {
            "note": ["NONE"] * 8 + ["WL", "BL", None],
            "deliver": ["yes"] * 8 + ["no - call CD", "no", None],
            "takecheck": ["yes"] * 6 + ["no", "no", None],
            "take_credit": ["0"] * 6 + ["1", "0.001", "no", None],
            "credit_product": ["0", "Lender-PDC", "Lender-CASH"],
        }
        return (
            choice(flag_values[column])
            if column in flag_values
            else maybe_edge_case(AMOUNTS, choice(["0", "0", "0", "30,000"]))
        )

    buyer_ids = [f"C{number}" for number in range(70)]
    rows_by_table = {
        "businesses": [
            (
                bid,
                maybe_edge_case([None, "", "Test", "Testing", "test"], f"Shop {bid}"),
                random_timestamp(random_date()),
                choice(["GROCERY", "KIOSK", None]),
                choice(["SMALL", None]),
                maybe_edge_case(
                    [None], [random_address() for _ in range(rng.randrange(5))], 0.1
                ),
            )
            for bid in SHOPS
        ],
        "exception_lists": [
            (
                choice(SHOPS + INVALID_IDS),
                choice(["whitelist", "whitelist", "blacklist", "Blacklist"]),
            )
            for _ in range(25)
        ],
        "buyers": [
            (
                buyer_id,
                random_shop_id(),
                choice(PHONES),
                maybe_edge_case([None, True], False, 0.1),
            )
            for buyer_id in buyer_ids
        ],
        "listings": [
            (
                listing_id,
                *(maybe_edge_case([None], 1, 0.08) for _ in range(3)),
                choice([True, False, None]),
            )
            for listing_id in range(20)
        ],
        "order_items": [
            (
                line_id,
                maybe_edge_case([None, "C999", "C1", "C1"], choice(buyer_ids)),
                maybe_edge_case([None, 99], rng.randrange(20), 0.05),
                random_timestamp(random_date()),
                maybe_edge_case(
                    [None, Decimal(0), Decimal("-0.01")],
                    Decimal(rng.randrange(1, 1_500_000)) / 100,
                    0.1,
                ),
                maybe_edge_case([None, 0, -3], choice([1, 3, 7]), 0.1),
                *(random_units() for _ in range(3)),
            )
            for line_id in range(-5, 600)
        ],
        "item_attempts": [
            (
                maybe_edge_case([None], rng.randrange(650), 0.05),
                maybe_edge_case([None], random_date(), 0.05),
                *(choice([None, 0, 0, 0, 0, 1]) for _ in range(2)),
                None,
                choice([True, False, None]),
            )
            for _ in range(800)
        ],
        "promises": [
            (
                rng.randrange(-5, 650),
                random_timestamp(
                    date(2017, 11, 28)
                    + timedelta(days=maybe_edge_case(range(-2, 5), 0, 0.5))
                ),
                random_timestamp(date(2017, 11, 26)),
            )
            for _ in range(700)
        ],
        "store_visits": [
            (
                random_shop_id(),
                maybe_edge_case([None], random_date(), 0.05),
                random_cheque_number(),
            )
            for _ in range(600)
        ],
        "cheque_ledger": [
            (
                maybe_edge_case(DATES, str(random_date())),
                random_shop_id(),
                random_amount(),
                maybe_edge_case(
                    [None, "Bounced", "bounced", "Collected", "Replaced"],
                    "Cleared",
                    0.5,
                ),
                choice(REASONS),
                choice(DAY_COUNTS),
                random_cheque_number(),
                None,
            )
            for _ in range(500)
        ],
        "credit_accounts": [
            (
                random_shop_id(),
                choice(SHOPS),
                maybe_edge_case([None, "active", "CLOSED"], "ACTIVE"),
                random_amount(),
                maybe_edge_case(AMOUNTS, "60,000"),
                choice(["Lender-CASH", "Lender-PDC", "Lender-PDC30", "0", None]),
            )
            for _ in range(60)
        ],
        "credit_ledger": [
            (
                random_shop_id(),
                random_amount(),
                maybe_edge_case(
                    [None, "Pending", "Pending", "Cleared ", "Bounced"], "Cleared"
                ),
                maybe_edge_case([None, "Yes", "yes"], "No"),
                choice(DAY_COUNTS),
                choice(DAY_COUNTS),
                maybe_edge_case(DATES, str(random_date())),
                random_amount(),
            )
            for _ in range(250)
        ],
        "legacy_report": [
            (
                choice(
                    [
                        date(2017, 11, 7),
                        date(2017, 11, 21),
                        date(2017, 11, 28),
                        date(2017, 12, 5),
                    ]
                ),
                random_shop_id(),
                *map(random_legacy_value, SCHEMAS["legacy_report"].names[3:]),
            )
            for _ in range(450)
        ],
    }

    tables = {}
    for table, rows in rows_by_table.items():
        if table not in ("businesses", "buyers", "listings"):
            rows += rng.choices(rows, k=len(rows) // 8)
        columns = [name for name in SCHEMAS[table].names if name != "sheet_row"]
        tables[table] = [dict(zip(columns, row, strict=True)) for row in rows]
    return tables
