"""Order MinHash fingerprints of whole texts, in DataFrame functions alone.

A text is read as overlapping pairs of words, which lie between white space; in scripts
that put none between words, each character stands for a word. Repeats of a pair are told apart
by their occurrence number in the whole text, which is hashed with the pair, so
that a frequent pair does not crowd out the others. The smallest of these hashes are selected,
put back in text order, and each run of two of them is hashed. Two texts share
such a hash only where the same pairs follow each other, so the likeness of
fingerprints falls with the edits between the texts, moved passages included,
and not only with the words they lack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.components import saved
from roadflow.session import write_parallelism

SELECTED = 64
# White space, and the place after a character of a script written without it.
_BREAK = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# Above this many pairs, those with large hashes are dropped before sorting: twice
# the number selected is left on average.
_DIRECT = 2 * SELECTED


def fingerprint(text: Column, selected: int = SELECTED) -> Column:
    """Hashes of a text's selected word pairs in runs of two, in text order.

    The first word makes a pair with the start of the text,
    and so does the first pair selected. Equal texts have equal fingerprints, and a null text has that of an empty one.
    """
    def pairs(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i - 1)).alias("key"), i.alias("place"))))

    def numbered(placed: Column) -> Column:
        # Equal pairs lie side by side in order of place; each group of them is numbered from 0.
        n = F.size(placed)
        firsts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get(placed, i)["key"] != F.get(placed, i - 1)["key"]))
        return _let(firsts, lambda at: F.flatten(F.transform(at, lambda first, k: F.transform(
            F.slice(placed, first + 1, F.coalesce(F.get(at, k + 1), n) - first),
            lambda p, i: F.struct(F.xxhash64(p["key"], i).alias("key"), p["place"].alias("place"))))))

    def smallest(placed: Column) -> Column:
        bound = F.lit(-(2.0**63)) + F.lit(2.0**64) * _DIRECT / F.size(placed)
        bound = F.when(F.size(placed) <= _DIRECT, F.lit(2**63 - 1)).otherwise(bound.cast("long"))
        few = _let(bound, lambda limit: F.filter(placed, lambda p: p["key"] <= limit))
        # Should too few be left, all of them are sorted.
        return _let(few, lambda f: F.slice(F.sort_array(
            F.when((F.size(f) >= selected) | (F.size(f) == F.size(placed)), f).otherwise(placed)), 1, selected))

    def in_text_order(chosen: Column) -> Column:
        return F.sort_array(F.transform(chosen, lambda p: F.struct(p["place"].alias("place"), p["key"].alias("key"))))

    def runs(ordered: Column) -> Column:
        return F.transform(ordered, lambda p, i: F.hash(p["key"], F.get(ordered, i - 1)["key"]))

    words = F.split(F.coalesce(text, F.lit("")), _BREAK)
    return _let(_let(_let(_let(_let(words, pairs), numbered), smallest), in_text_order), runs)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, as the single element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two fingerprints have in common, 0 to 1; two empty ones are alike."""
    both, either = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.when(either == 0, 1.0).otherwise(both / either)


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal text, 8 digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def following(ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id_col, next_id): the next smaller id of each distinct id; the smallest is followed by the largest.

    Ids are dealt out by ranges of about equal numbers, and put in order within each. Only the last id of
    each range is ordered as a whole.
    """
    ids = ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    ranges = ids.repartitionByRange(write_parallelism(ids.sparkSession), "id")
    # Stored, as ranges are drawn anew whenever they are computed.
    ids = saved(ranges.withColumn("block", F.spark_partition_id()), "id_ranges")
    ends = ids.groupBy("block").agg(F.max("id").alias("last"))
    before = ends.select("block", F.expr("lag(last) over (order by block)").alias("earlier"),
                         F.expr("max(last) over ()").alias("largest"))
    within = ids.select("id", "block", F.expr("lag(id) over (partition by block order by id)").alias("own"))
    return (within.join(before, "block")
            .select(F.col("id").alias(id_col), F.coalesce("own", "earlier", "largest").alias("next_id")))
