"""Mix the sources of a corpus to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order and split into blocks. Shards sample
blocks by index (see `shards`), and a join on that index maps blocks back to documents. Running
totals are computed per range partition, so they scale to sources of any size.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from dockledger.llm.rows import (
    content_hash,
    wrap_with_row_id,
    evaluate_once,
    unwrap_rows,
)
from dockledger.llm.shards import ShardLayout, draw_slots
from dockledger.llm.words import WORD_PATTERN, word_count
from dockledger.operators.joins import skew_join
from dockledger.operators.ordering import with_row_numbers
from dockledger.operators.stacking import create_literal_df

# Sampling needs the full source list for every draw, so inputs with more sources are rejected.
MAX_SOURCES = 100_000

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]


def cycle_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_repeats: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_repeats * size``."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Each source needs one weight, and none may be negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        cap = Fraction(max_repeats * sizes[index])
        targets[index] = min(budget * active_weights[index] / remaining_weight, cap)
        budget = budget - targets[index]
        remaining_weight = remaining_weight - active_weights[index]
    return targets


class SourceMix:
    """A weighted mix of ``documents`` by ``source``, targeting ``share`` times their word count.

    ``weight_fn`` receives the source names in code point order, nulls last, and returns their
    weights. Each source contributes its target rounded to the nearest word, and no word is used
    more than ``max_repeats`` times. Documents without words are never sampled, and duplicate rows
    are treated as separate documents. The result does not depend on row order or partitioning.

    ``size`` optionally names a precomputed word count column, so `usage` does not need ``text``.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight_fn: WeightFunction,
        *,
        share: float = 1.0,
        max_repeats: int = 3,
        layout: ShardLayout = ShardLayout(),
        size: str | None = None,
    ):
        self._spark = documents.sparkSession
        self._layout = layout
        self._rows = wrap_with_row_id(
            documents,
            source=col("source").cast("string"),
            size=coalesce(size, lit(0)).cast("long") if size else word_count("text"),
            draw=xxhash64(lit(layout.seed), "doc_id"),
            tie=content_hash(),
        )
        names, self._sizes = self._measure_sources()
        total = round(share * sum(self._sizes))
        self._targets = allocate_capped_targets(
            self._sizes, weight_fn(names), total, max_repeats
        )
        offsets = accumulate(self._sizes, initial=0)
        self._sources = create_literal_df(
            self._spark,
            zip(
                names,
                range(len(names)),
                self._sizes,
                map(float, self._targets),
                offsets,
            ),
            "name string, rank long, source_size long, target double, source_start long",
        )

    def usage(self) -> DataFrame:
        """Add ``size``, ``source_size``, ``target`` and ``taken`` word counts to each input row."""
        sampled_counts = (
            self._spans().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        joined = self._with_sources(self._rows).join(sampled_counts, "row", "left")
        result_cols = {name: col(name) for name in ("size", "source_size", "target")}
        return unwrap_rows(joined, **result_cols, taken=coalesce("taken", lit(0)))

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with only sampled words in ``text``."""
        sorted_spans = sort_array(collect_list(struct("first", "n_words"))).alias(
            "stretches"
        )
        sampled_docs = (
            self._spans()
            .groupBy("row", "epoch")
            .agg(sorted_spans, F.sum("n_words").alias("taken"))
            .join(self._rows, "row")
        )

        def build_text(words: Column) -> Column:
            slices = transform("stretches", lambda span: _slice_words(words, span))
            return array_join(flatten(slices), "")

        spaced_words = regexp_extract_all("given.text", lit(rf"{WORD_PATTERN}\s*"), 0)
        is_complete = col("taken") == col("size")
        text = when(is_complete, col("given.text")).otherwise(
            evaluate_once(spaced_words, build_text)
        )
        return unwrap_rows(sampled_docs, text=text)

    def blocks(self) -> DataFrame:
        """Return the packed blocks, with ``shard``, ``position``, ``source`` and ``words``."""
        span = struct("shard", "position", "start", "first", "n_words")
        spans_by_row = (
            self._spans().groupBy("row").agg(collect_list(span).alias("spans"))
        )

        def attach_words(words: Column) -> Column:
            return transform(
                "spans", lambda span: span.withField("words", _slice_words(words, span))
            )

        exploded_spans = inline(
            evaluate_once(
                regexp_extract_all("given.text", lit(WORD_PATTERN), 0), attach_words
            )
        )
        sorted_spans = sort_array(collect_list(struct("start", "words")))
        return (
            spans_by_row.join(self._rows, "row")
            .select("source", exploded_spans)
            .groupBy("shard", "position", "source")
            .agg(flatten(sorted_spans["words"]).alias("words"))
        )

    def _measure_sources(self) -> tuple[list[str | None], list[int]]:
        totals = self._rows.groupBy("source").agg(F.sum("size").alias("size"))
        sources = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
        if len(sources) > MAX_SOURCES:
            raise ValueError(
                f"More than {MAX_SOURCES} sources; group them before mixing"
            )
        return [row["source"] for row in sources], [row["size"] for row in sources]

    def _with_sources(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._sources), col("source").eqNullSafe(col("name")))

    def _spans(self) -> DataFrame:
        """Return the ``first`` word offset and ``n_words`` of each document in each slot's block."""
        block_size = self._layout.block_words
        sort_keys = ["rank", "draw", "size", "tie", "row"]
        non_empty = self._with_sources(self._rows.filter("size > 0")).select(
            *sort_keys, "source_start"
        )
        block_ids_expr = (
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        doc_blocks = (
            with_row_numbers(
                non_empty, [col(name) for name in sort_keys], "place", totals=["size"]
            )
            .selectExpr(
                "row", "rank", "size", "running_size - size - source_start AS start"
            )
            .withColumn("block", explode(expr(block_ids_expr)))
        )
        slots = draw_slots(
            self._spark, self._sizes, list(map(round, self._targets)), self._layout
        )
        return (
            skew_join(doc_blocks, slots.hint("merge"), ["rank", "block"])
            .withColumn("first", expr(f"greatest(block * {block_size} - start, 0)"))
            .withColumn(
                "n_words",
                expr(f"least(block * {block_size} + length - start, size) - first"),
            )
            .filter("n_words > 0")
        )


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, (span["first"] + 1).cast("int"), span["n_words"].cast("int"))
