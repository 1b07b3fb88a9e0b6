"""Replacing personal data by keyed, realistic surrogates, with DataFrame functions alone.

A value gets the same surrogate wherever and however it is spelt, so who is who survives across the corpus.
No two values get the same one, and apart from given names, none gets a value that occurs in the corpus.
Only documents with a mention are stored or shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.entities import (
    FORMATTED_KINDS,
    PERSON_PATTERN,
    WORD_END,
    WORD_START,
    EntityKind,
    build_entity_kinds,
    extract_name_words,
)
from payrisk.sources.scratch import materialize_as_parquet

MAX_ATTEMPTS = 40

_FORMATTED_PATTERN = "|".join(kind.pattern for kind in FORMATTED_KINDS)


def replace_personal_data(
    docs: DataFrame, key: str, kinds_column: str | None = None
) -> DataFrame:
    """The documents with all their columns, and surrogates in ``text`` for the mentions found there.

    E-mail, IP and MAC addresses, secrets, bank accounts, cards, national ids and phone numbers keep their
    layout and script, and have right check digits. A person is recognised by a title, a common given name or an
    introduction such as "my name is". The words of that name are then replaced everywhere in the document,
    keeping gender and script. Initials and particles such as "von" stay, and so does an unbroken run of digits
    that fails a card's check digit.

    Every row stays, whatever its length or id and also if repeated. Null and empty texts are unchanged. The same
    key and corpus always give the same result. ``kinds_column`` adds, or replaces, a column with the kind of
    every mention in text order. The scratch folder and logged plans reveal the mapping, so protect them.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text").cast("string")
    has_mention = _has_mention(text)
    marked = materialize_as_parquet(
        rows.filter(has_mention)
        .withColumns(
            {"row": F.monotonically_increasing_id(), "names": extract_name_words(text)}
        )
        .withColumn(
            "mentions", F.regexp_extract_all(text, _mention_pattern(F.col("names")), 0)
        )
    )
    mentions = marked.select("row", F.posexplode("mentions").alias("place", "mention"))
    replaced = mentions.join(build_surrogate_table(mentions, key), "mention", "left")
    surrogate = F.coalesce("surrogate", "mention").alias("surrogate")
    listed = F.sort_array(F.collect_list(F.struct("place", "kind", surrogate)))
    in_order = replaced.groupBy("row").agg(listed.alias("new"))

    between = F.split(text, _mention_pattern(F.col("names")))
    new_text = F.array_join(
        F.zip_with(
            between, "new.surrogate", lambda kept, new: F.concat_ws("", kept, new)
        ),
        "",
    )
    no_kinds = F.array().cast("array<string>")
    # A name made of titles alone, such as "Herr Professor", marks its row but gives nothing to replace.
    changed = marked.join(in_order, "row", "left").select(
        F.col("doc").withField("text", F.coalesce(new_text, text)).alias("doc"),
        F.coalesce(F.array_compact("new.kind"), no_kinds).alias("kinds"),
    )
    result = changed.unionByName(
        rows.filter(~has_mention).withColumn("kinds", no_kinds)
    )
    if kinds_column:
        result = result.withColumn(
            "doc", F.col("doc").withField(kinds_column, F.col("kinds"))
        )
    return result.select("doc.*")


def build_surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """Each distinct genuine ``mention`` with its ``kind`` and its ``surrogate``, spelt alike."""
    if not key:
        raise ValueError("surrogates need a key")
    kinds = build_entity_kinds(key)
    mention = F.col("mention")
    kind = F.coalesce(
        *(F.when(mention.rlike(f"^(?:{each.pattern})$"), each.name) for each in kinds)
    )
    # Stored, or the filter below would be pushed under the distinct and classify every occurrence once per kind.
    classified = materialize_as_parquet(
        mentions.select("mention").distinct().withColumn("kind", kind)
    )
    genuine = classified.filter(
        _dispatch_by_kind(kinds, lambda each: each.genuine(mention))
    )
    values = materialize_as_parquet(
        genuine.withColumn(
            "value", _dispatch_by_kind(kinds, lambda each: each.value(mention))
        )
    )
    assigned = values.join(
        _assign_unique_surrogates(values, kinds, key), ["kind", "value"]
    )
    surrogate = _dispatch_by_kind(
        kinds, lambda each: each.render(mention, F.col("stand_in"))
    )
    return materialize_as_parquet(
        assigned.select("mention", "kind", surrogate.alias("surrogate"))
    )


def _assign_unique_surrogates(
    values: DataFrame, kinds: Sequence[EntityKind], key: str
) -> DataFrame:
    """A ``stand_in`` per ``kind`` and ``value``. Of values that draw the same, all but the first draw again."""
    waiting = values.select("kind", "value").distinct()
    real = waiting.filter(
        ~F.col("kind").isin([each.name for each in kinds if each.closed])
    )
    taken = real.withColumnRenamed("value", "stand_in")
    assigned = []
    # Plans are logged, so they get a digest instead of a key that may also open other things.
    secret = hashlib.sha256(f"surrogates:{key}".encode()).hexdigest()
    for attempt in range(MAX_ATTEMPTS):
        seed = F.sha2(
            F.concat_ws(":", F.lit(f"{secret}:{attempt}"), "kind", "value"), 256
        )
        seeded = waiting.withColumn("seed", seed)
        drawn = _dispatch_by_kind(
            kinds, lambda each: each.draw(F.col("value"), F.col("seed"), attempt)
        )
        free = seeded.withColumn("stand_in", drawn).join(
            taken, ["kind", "stand_in"], "left_anti"
        )
        winners = materialize_as_parquet(
            free.groupBy("kind", "stand_in").agg(F.min("value").alias("value"))
        )
        assigned.append(winners)
        waiting = materialize_as_parquet(
            waiting.join(winners, ["kind", "value"], "left_anti")
        )
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        taken = taken.unionByName(winners.drop("value"))
    raise RuntimeError(
        f"the corpus leaves too few unused values of the kind {waiting.first().kind}"
    )


def _dispatch_by_kind(
    kinds: Sequence[EntityKind], expression: Callable[[EntityKind], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == each.name, expression(each)) for each in kinds)
    )


def _has_mention(text: Column) -> Column:
    """Most texts have none, and are cleared by the quick hints alone."""
    found = F.lit(False)
    for hint in dict.fromkeys(kind.hint for kind in FORMATTED_KINDS):
        patterns = "|".join(
            kind.pattern for kind in FORMATTED_KINDS if kind.hint == hint
        )
        found |= text.rlike(hint) & text.rlike(f"{WORD_START}(?:{patterns}){WORD_END}")
    return F.coalesce(found | text.rlike(PERSON_PATTERN), F.lit(False))


def _mention_pattern(names: Column) -> Column:
    return F.concat(
        F.concat_ws("|", F.lit(f"{WORD_START}(?:{_FORMATTED_PATTERN}"), names),
        F.lit(f"){WORD_END}"),
    )
