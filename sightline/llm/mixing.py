"""Mixing sources to target weights on a low-discrepancy schedule, in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    conv,
    count,
    explode,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sightline.llm.joins import hash_group_key, broadcast_or_salted_join
from sightline.operators.skew import with_running_totals
from sightline.sources.workspace import keeps_only_result, materialize

# Points find their source by an equi-join on this many cells of the unit interval.
_CELL_BITS = 12


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; zero for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def compute_document_sizes(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Store what mixing needs of each row: ``doc_id``, ``source``, ``size`` and a ``row_no``.

    ``size`` defaults to the words of ``text``; null or less than zero counts as zero. Each row is
    a document, even if its id is null or repeated. Other columns are ignored.
    """
    size = word_count(col("text")) if size is None else greatest(size, lit(0))
    sized = documents.select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "source",
        hash_group_key("source").alias("source_key"),
        size.cast("bigint").alias("size"),
    )
    return materialize(sized, "sizes")


def assign_cyclic_weights(sized: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Hand out the weights of ``cycle`` in turn to the sources in code point order, null last."""
    sources = materialize(
        sized.select("source", lit(1).alias("one")).distinct(), "sources"
    )
    ranked = with_running_totals(
        sources, [], [col("source").asc_nulls_last()], {"rank": "one"}
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


@keeps_only_result
def source_targets(
    sized: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Share out ``budget_share`` of all sizes by ``weights`` (``source``, ``weight``).

    No target exceeds ``max_epochs`` times its source's size; the excess goes to the others by
    weight. Returns ``source_key``, ``source_size`` and ``target``. Null is a source like any other,
    and one without a positive weight gets nothing.
    """
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(hash_group_key("source").alias("source_key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    sources = sizes.join(weights, "source_key", "left").withColumns(
        {"weight": weight, "cap": cap}
    )
    sources = materialize(sources, "sources")
    all_sizes, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()

    # Sources reach their caps in this order. Supposing that all before one are capped gives the
    # others a rate per unit of weight, and the highest such rate is the true one.
    fills_first = [col("cap") / col("weight"), "source_key"]
    totals = {"caps": "cap", "weights": "weight"}
    filling = with_running_totals(
        sources.filter(col("weight") > 0), [], fills_first, totals
    )
    budget_left = budget_share * (all_sizes or 0) - (col("caps") - col("cap"))
    weight_left = greatest(all_weights - col("weights"), lit(0.0)) + col("weight")
    (rate,) = filling.agg(F.max(budget_left / weight_left)).first()
    target = least(col("cap").cast("double"), col("weight") * (rate or 0.0))
    return sources.select("source_key", "source_size", target.alias("target"))


@keeps_only_result
def schedule_mix(
    sized: DataFrame, targets: DataFrame, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Lay out the mix as a sequence of equal blocks in which every stretch is well balanced.

    Each source's documents are shuffled, anew for every epoch, and cut into blocks of
    ``block_size`` until its target is met, to the nearest unit. Its n-th slot in the schedule
    gets its n-th block. Returns a row per span of a document: ``slot`` (ascending, with gaps),
    ``offset`` in that block, ``row_no``, ``doc_id``, ``source``, ``size``, ``epoch``, and the
    span's ``start`` and ``length`` in the document.

    Documents of size zero have no span, and no documents give no rows. The order depends only on
    ids, sizes and ``seed``, so reruns agree up to the swapping of rows that are equal in both.
    """
    quota = F.round("target").cast("bigint")
    quotas = targets.select("source_key", "source_size", quota.alias("quota")).filter(
        "quota > 0"
    )
    spans = _compute_block_spans(sized, quotas, block_size, seed)
    placed = spans.join(_assign_slots(quotas, block_size), ["source_key", "block"])
    return placed.select("slot", *spans.drop("source_key", "block").columns)


def van_der_corput(index: Column, bits: int) -> Column:
    """The ``index``-th point of the base-2 van der Corput sequence, times ``2 ** bits``."""
    return conv(reverse(lpad(F.bin(index), bits, "0")), 2, 10).cast("bigint")


def _assign_slots(quotas: DataFrame, block_size: int) -> DataFrame:
    """Each ``slot`` with its source and its rank there, ``block``.

    Sources divide an interval by their cumulative numbers of blocks, and a slot goes to the one
    on which its point falls. A whole period of points hits every block once, so no source is
    short or over. A point beyond the last source leaves its slot unused.
    """
    counted = quotas.withColumn(
        "blocks", _integer_divide(col("quota") - 1, block_size) + 1
    )
    intervals = with_running_totals(counted, [], ["source_key"], {"end": "blocks"})
    (block_ct,) = counted.agg(F.sum("blocks")).first()
    bits = max(((block_ct or 1) - 1).bit_length(), 1)
    coarse = max(bits - _CELL_BITS, 0)
    low = col("end") - col("blocks")
    high = col("end") - 1
    cell = explode(sequence(shiftright(low, coarse), shiftright(high, coarse)))
    cells = intervals.select(
        "source_key", low.alias("low"), high.alias("high"), cell.alias("cell")
    )

    point = van_der_corput(col("id"), bits)
    points = quotas.sparkSession.range(1 << bits).select(
        col("id").alias("slot"),
        point.alias("point"),
        shiftright(point, coarse).alias("cell"),
    )
    slots = (
        broadcast_or_salted_join(
            points, materialize(cells, "cells"), "cell", "slot", "inner"
        )
        .filter(col("point").between(col("low"), col("high")))
        .select("source_key", "slot", lit(1).alias("one"))
    )
    ranked = with_running_totals(slots, ["source_key"], ["slot"], {"rank": "one"})
    return ranked.select("source_key", "slot", (col("rank") - 1).alias("block"))


def _compute_block_spans(
    sized: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Cut each source's shuffled stream of documents into blocks."""
    last_epoch = _integer_divide(col("quota") - 1, col("source_size")).cast("int")
    passes = (
        broadcast_or_salted_join(
            sized.filter(col("size") > 0), quotas, "source_key", "row_no", "inner"
        )
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    order = ["epoch", "lot", "doc_id", "size", "row_no"]
    stream = with_running_totals(passes, ["source_key"], order, {"end": "size"})
    begin = col("end") - col("size")
    end = least("end", "quota")
    blocks = sequence(
        _integer_divide(begin, block_size), _integer_divide(end - 1, block_size)
    )
    cut = stream.filter(begin < col("quota")).withColumn("block", explode(blocks))
    block_begin = col("block") * block_size
    span_begin = greatest(begin, block_begin)
    return cut.select(
        "source_key",
        "block",
        (span_begin - block_begin).alias("offset"),
        *("row_no", "doc_id", "source", "size", "epoch"),
        (span_begin - begin).alias("start"),
        (least(end, block_begin + block_size) - span_begin).alias("length"),
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def compute_document_usage(
    sized: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Every document with its source's figures and how much of it is ``taken``, repeats counted."""
    taken = spans.groupBy("row_no").agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    documents = broadcast_or_salted_join(sized, targets, "source_key", "row_no").join(
        taken, "row_no", "left"
    )
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
    ]
    return documents.fillna(0, ["taken"]).select(*columns)


def resample_documents(
    documents: DataFrame, cycle: Sequence[float], **limits
) -> DataFrame:
    """The mix as whole rows of ``documents``, each once for every epoch that takes it.

    Sources are weighted by ``cyclic_weights``, and ``limits`` go to ``source_targets``. The one
    document per source that the target cuts through is included if at least half of it is taken.
    """
    identity = xxhash64("doc_id", "source", "text")
    sized = compute_document_sizes(
        documents.select(identity.alias("doc_id"), "source", "text")
    )
    spans = schedule_mix(
        sized, source_targets(sized, assign_cyclic_weights(sized, cycle), **limits)
    )
    middle = _integer_divide(col("size") - 1, 2) - col("start")
    picked = spans.filter(middle.between(0, col("length") - 1))
    picks = picked.groupBy(col("doc_id").alias("identity")).agg(
        count("*").alias("picks")
    )
    rows = documents.select(identity.alias("identity"), struct("*").alias("row"))
    chosen = rows.dropDuplicates(["identity"]).join(picks.hint("merge"), "identity")
    return chosen.select("row", explode(sequence(lit(1), "picks"))).select("row.*")
