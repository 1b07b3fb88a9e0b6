-- uses: order_item_facts, cheque_ledger_clean, credit_ledger_clean, business_spine
WITH lines AS (
    SELECT order_item_id, bid, net_units, min(attempt_date) AS delivery_day
    FROM order_item_facts WHERE coalesce(reattempt_quantity, 0) = 0 AND attempt_date IS NOT NULL GROUP BY ALL
), goods AS (
    SELECT bid, delivery_day, net_units * (order_item_amount::DECIMAL(28, 2) * 100)::HUGEINT AS total,
           nullif(abs(quantity::HUGEINT), 0) AS parts,
           sign(total) * sign(quantity) * ((2 * abs(total) + parts) // (2 * parts)) AS cents
    FROM lines JOIN (SELECT DISTINCT order_item_id, order_item_amount, quantity FROM order_items) USING (order_item_id)
), paid AS (
    SELECT bid, date, amount AS cheque, NULL AS credit FROM cheque_ledger_clean
    UNION ALL SELECT bid, cheque_collected_date, NULL, amount FROM credit_ledger_clean
), entries AS (
    SELECT bid, delivery_day, 1 AS item, cents FROM goods
    UNION ALL BY NAME
    SELECT bid, 1 AS payment, cheque, credit,
           (SELECT max(delivery_day) FROM goods
            WHERE goods.bid = paid.bid AND date - delivery_day BETWEEN 0 AND 7) AS delivery_day
    FROM paid
)
SELECT bid, delivery_day, count(item) AS items, count(payment) AS payments,
       (coalesce(sum(cents), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS delivered_value,
       coalesce(sum(cheque), 0)::DECIMAL(28, 2) AS cheque_value,
       coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_value,
       (delivered_value - cheque_value - credit_value)::DECIMAL(28, 2) AS uncovered
FROM entries SEMI JOIN business_spine USING (bid)
GROUP BY bid, delivery_day
