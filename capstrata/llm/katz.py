"""An n-gram language model with Good-Turing discounting and Katz backoff, stored in sharded tables.

For a word ``w`` after the context ``h``, where ``h'`` is ``h`` without its first word::

    P(w | h) = discounted count(h w) / count(h)    if h w was seen
             = backoff(h) * P(w | h')              otherwise

``backoff(h)`` is the probability mass freed by discounting, divided by the mass that ``h'`` assigns
to words not seen after ``h``, so every distribution sums to 1. The mass freed from the empty context
is split across enough unknown words to make each half as likely as a word seen once, so gibberish
scores lower than any in-vocabulary text. No n-grams are pruned.

Each order is a table sharded by context, so a shard can normalize its contexts locally. Training
shuffles each n-gram to its suffix's shard to get the lower-order probability, then to its own shard.
Scoring routes each token to its highest-order shard, which resolves it or backs off to the next order.

Hot contexts would cause skew, so their n-grams are distributed across all shards. Their totals and
the frequent n-grams themselves form the *head* table of an order, which is replicated to every task.
Words and n-grams are identified by 64-bit hashes.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
)

from capstrata.filesystem import read_text, write_text
from capstrata.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from capstrata.llm.packets import (
    PACKET_SCHEMA,
    Records,
    Routes,
    find,
    joined,
    merged,
    encode_packet,
    sum_by_key,
    decode_packet,
)
from capstrata.llm.tasks import (
    Columns,
    map_partitions,
    row_key,
    slice_batches,
    select_text_columns,
    sanitize_text,
)
from capstrata.llm.words import WordBatch
from capstrata.scratch import (
    early_shuffle_cleanup,
    materialize,
    result_only,
    scratch_space,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Bounds the head table: an n-gram is frequent if it occurs about once per this many tokens or would fill a shard.
HEAD_SIZE = 100_000

_BEGIN, _END = np.uint64(1), np.uint64(2)
_BYTES_PER_TOKEN = 6
_SLICE_BYTES = 4 << 20
_TABLE, _GRAMS, _SUMS, _HEAD_GRAMS, _HEAD_CONTEXTS, _TALLY = range(6)


class NgramTable(NamedTuple):
    """A shard or head table for one order: n-gram keys with their counts, and context keys with their masses.

    ``masses`` has three rows: a context's count, the sum of its n-grams' discounted counts, and the
    sum of their lower-order probabilities.
    """

    grams: np.ndarray = np.zeros(0, np.uint64)
    counts: np.ndarray = np.zeros(0, np.int64)
    contexts: np.ndarray = np.zeros(0, np.uint64)
    masses: np.ndarray = np.zeros((3, 0))


@dataclass(frozen=True)
class NgramOrder:
    """State for one n-gram order, replicated to every task. ``grams`` are word hashes, one row per position."""

    n_shards: int
    discounts: np.ndarray
    head: NgramTable

    def shard_of(self, grams: np.ndarray) -> np.ndarray:
        return _assign_shards(grams, self.head.contexts, self.n_shards)

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def look_up(
        self, table: NgramTable, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count in ``table``, and its probability if seen or its backoff weight otherwise."""
        counts = np.zeros(grams.shape[1], np.int64)
        masses = np.zeros((3, grams.shape[1]))
        contexts = _hash_ngrams(grams[:-1])
        seen, indices = find(table.grams, _hash_ngrams(grams))
        counts[seen] = table.counts[indices]
        for lookup_table in (self.head,) if table is self.head else (self.head, table):
            found, indices = find(lookup_table.contexts, contexts)
            masses[:, found] = lookup_table.masses.take(indices, axis=1)
        total, discounted_total, lower_mass = masses
        # If nothing was discounted, add a pseudocount so that unseen words do not get zero probability.
        total = total + (total == discounted_total)
        normalizer = (
            1 - lower_mass
            if len(grams) > 1
            else np.ceil(2 * (total - discounted_total) / self.discounts[1] - 1e-6)
        )
        return (
            counts,
            np.where(
                seen, self.discounted(counts), (total - discounted_total) / normalizer
            )
            / total,
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained model: its orders starting at unigrams, the folder containing their tables, and unigram totals."""

    folder: str
    orders: list[NgramOrder]
    n_tokens: int
    n_types: int


def good_turing_discounts(tally: np.ndarray) -> np.ndarray:
    """Compute Katz discount factors for counts 0 to ``MAX_DISCOUNTED_COUNT + 1`` from the counts of counts.

    A count is left undiscounted if its factor is undefined or outside (0, 1), as happens with sparse data.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(all="ignore"):
        correction = (
            (MAX_DISCOUNTED_COUNT + 1) * tally[MAX_DISCOUNTED_COUNT + 1] / tally[1]
        )
        factors = (
            (counts + 1) * tally[counts + 1] / (counts * tally[counts]) - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
    )


def train_katz(
    docs: DataFrame, folder: str, order: int = 2, tokens_per_shard: int = 2_000_000
) -> KatzModel:
    """Train a model on all n-grams up to length ``order`` and save it to a new ``folder``.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. A null or
    empty text has only the end token. Duplicate rows are counted separately. A model trained on an
    empty corpus assigns every token a probability of 1/2.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    estimated_tokens = (
        texts.agg(F.sum(octet_length("text") / _BYTES_PER_TOKEN + 1)).first()[0] or 0
    ) + 1
    n_shards = max(
        int(estimated_tokens // tokens_per_shard) + 1,
        min(spark.sparkContext.defaultParallelism, 8),
    )
    min_head_count = int(max(min(estimated_tokens / HEAD_SIZE, tokens_per_shard), 2))
    orders = []
    histograms = []
    routes = Routes.to(n_shards)
    for n in range(1, order + 1):
        with scratch_space(spark), early_shuffle_cleanup(spark):
            lower = (orders[-1], _read_shards(spark, folder, n - 1)) if orders else None
            count_packets = materialize(_count_ngrams(texts, n, routes, lower))
            histograms.append(_sum_count_frequencies(count_packets))
            hot_contexts = _get_hot_contexts(n, orders[-1] if orders else None)
            pending_order = NgramOrder(
                n_shards,
                good_turing_discounts(histograms[-1]),
                NgramTable(contexts=hot_contexts),
            )
            tables = routes.per_shard(
                count_packets.filter(col("kind") == _GRAMS),
                _make_table_builder(pending_order, min_head_count),
            )
            table_packets = materialize(tables, f"{folder}/order={n}")
            head = _build_head_table(table_packets, routes, hot_contexts)
            orders.append(NgramOrder(n_shards, pending_order.discounts, head))
            materialize(_table_to_packet_df(spark, head), f"{folder}/head={n}")
    summary = {
        "n_shards": n_shards,
        "discounts": [ngram_order.discounts.tolist() for ngram_order in orders],
        "n_tokens": int(histograms[0][-1]),
        "n_types": int(histograms[0][:-1].sum()),
    }
    write_text(spark, f"{folder}/summary.json", json.dumps(summary))
    return KatzModel(folder, orders, summary["n_tokens"], summary["n_types"])


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that ``train_katz`` saved to ``folder``."""
    summary = json.loads(read_text(spark, f"{folder}/summary.json"))
    heads = (
        spark.read.parquet(f"{folder}/head={n + 1}").first().payload
        for n in range(len(summary["discounts"]))
    )
    orders = [
        NgramOrder(
            summary["n_shards"], np.array(discounts), NgramTable(*decode_packet(head))
        )
        for discounts, head in zip(summary["discounts"], heads, strict=True)
    ]
    return KatzModel(folder, orders, summary["n_tokens"], summary["n_types"])


def score_documents(docs: DataFrame, model: KatzModel, waves: int = 2) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``score`` (the text's log10 probability) and a unigram baseline.

    ``n_known`` is the number of tokens seen in training, and ``base_score`` is the log10 probability
    under a unigram model with add-0.5 smoothing over all types and the unknown word. Documents are
    scored in ``waves`` batches, so only one batch's n-grams are shuffled at a time.
    """
    spark = docs.sparkSession
    texts = select_text_columns(docs).select("doc_id", row_key().alias("row"), "text")
    unigram_total = model.n_tokens + 0.5 * (model.n_types + 1)

    def compute_katz_terms(counts: np.ndarray, probs: np.ndarray) -> np.ndarray:
        return np.log10(probs)[None]

    def compute_unigram_terms(counts: np.ndarray, probs: np.ndarray) -> np.ndarray:
        return np.array(
            [np.ones(len(counts)), counts > 0, np.log10((counts + 0.5) / unigram_total)]
        )

    def compute() -> DataFrame:
        batches = (
            texts.filter(pmod(F.hash("doc_id"), lit(waves)) == batch_id)
            for batch_id in range(waves)
        )
        scores = [
            _sum_over_tokens(
                batch, model, len(model.orders), compute_katz_terms, ["score"]
            )
            for batch in batches
        ]
        baseline = _sum_over_tokens(
            texts,
            model,
            1,
            compute_unigram_terms,
            ["n_tokens", "n_known", "base_score"],
        )
        # Duplicate rows share a key, so each key's sums must be divided by its number of copies.
        row_counts = texts.groupBy("doc_id", "row").agg(
            count("*").cast("int").alias("copies")
        )
        per_copy_cols = {
            name: col(name) / col("copies")
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        return (
            row_counts.join(reduce(DataFrame.unionByName, scores), "row")
            .join(baseline, "row")
            .withColumns(per_copy_cols)
            .withColumn("copy", explode(array_repeat(lit(0), "copies")))
            .select(
                "doc_id",
                col("n_tokens").cast("long"),
                col("n_known").cast("long"),
                "base_score",
                "score",
            )
        )

    return result_only(spark, compute)


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    return combine_hashes(grams, grams.shape[1])


def _assign_shards(
    grams: np.ndarray, hot_contexts: np.ndarray, n_shards: int
) -> np.ndarray:
    contexts = _hash_ngrams(grams[:-1])
    keys = (
        np.where(find(hot_contexts, contexts)[0], _hash_ngrams(grams), contexts)
        if len(grams) > 1
        else _hash_ngrams(grams)
    )
    return keys % np.uint64(n_shards)


def _get_hot_contexts(n: int, lower: NgramOrder | None) -> np.ndarray:
    """Return the keys of the frequent (n - 1)-grams and the start-of-text context (the empty context for unigrams)."""
    start_context = _hash_ngrams(np.full((n - 1, 1), _BEGIN))
    return np.union1d(start_context, lower.head.grams) if lower else start_context


def _extract_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token and the index of the text it belongs to."""
    words = WordBatch(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + n)
    stream = np.full(offsets[-1], _BEGIN)
    stream[concat_ranges(offsets[:-1] + n - 1, words.counts)] = words.hashes()
    stream[offsets[1:] - 1] = _END
    is_token = np.ones(len(stream), bool)
    is_token[concat_ranges(offsets[:-1], np.full(len(texts), n - 1))] = False
    grams = np.empty((n, len(stream) - (n - 1) * len(texts)), np.uint64)
    for shift in range(n):
        grams[shift] = stream[shift : len(stream) - n + 1 + shift][is_token[n - 1 :]]
    return grams, lengths_to_row_indices(words.counts + 1)


def _sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per distinct n-gram. The output is clustered by last word so that it compresses well."""
    high_bits = np.uint64(0xFFFF << 48)
    keys = _hash_ngrams(grams) & ~high_bits | grams[-1] & high_bits
    sort_idx = np.argsort(keys)
    starts = find_run_starts(keys[sort_idx])
    return grams.take(sort_idx[starts], axis=1), np.add.reduceat(
        counts[sort_idx], starts
    )


def _count_ngrams(
    texts: DataFrame, n: int, routes: Routes, lower: tuple[NgramOrder, DataFrame] | None
) -> DataFrame:
    """Return (n-gram, count, lower-order probability) packets for each n-gram's shard, plus count histogram packets."""
    lower_order, lower_shards = lower or (None, None)
    hot_contexts = _get_hot_contexts(n, lower_order)
    n_shards = routes.n_shards

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            grams, _ = _extract_ngrams(batch["text"], n)
            grams, counts = _sum_ngram_counts(grams, np.ones(grams.shape[1], np.int32))
            shards = _hash_ngrams(grams) % np.uint64(n_shards)
            if lower_order:
                shards = np.where(
                    find(lower_order.head.grams, _hash_ngrams(grams[1:]))[0],
                    shards,
                    lower_order.shard_of(grams[1:]),
                )
            yield from routes.scatter(shards, _GRAMS, (grams, counts))

    def merge_shard(
        shard: int, packets: Iterator[tuple[int, Records]]
    ) -> Iterator[Columns]:
        suffix_table = NgramTable()
        partial_counts = []
        n_pending = 0
        n_merged = 0
        for kind, records in packets:
            if kind == _TABLE:
                suffix_table = NgramTable(*records)
                continue
            partial_counts.append((records[0], records[1].astype(np.int64)))
            n_pending += len(records[1])
            if n_pending > n_merged + 1_000_000:
                partial_counts = [_sum_ngram_counts(*joined(partial_counts))]
                n_pending, n_merged = 0, len(partial_counts[0][1])
        if not partial_counts:
            return
        grams, counts = _sum_ngram_counts(*joined(partial_counts))
        lower_probs = np.zeros(len(counts))
        if lower_order:
            in_head = find(lower_order.head.grams, _hash_ngrams(grams[1:]))[0]
            for lookup_table, mask in (
                (lower_order.head, in_head),
                (suffix_table, ~in_head),
            ):
                lower_probs[mask] = lower_order.look_up(lookup_table, grams[1:, mask])[
                    1
                ]
        histogram = np.bincount(
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )
        yield encode_packet(shard, _TALLY, (np.append(histogram, counts.sum()),))
        yield from routes.scatter(
            _assign_shards(grams, hot_contexts, n_shards),
            _GRAMS,
            (grams, counts, lower_probs),
        )

    return routes.per_shard(
        map_partitions(texts, count_partition, PACKET_SCHEMA),
        merge_shard,
        at_home=lower_shards,
    )


def _sum_count_frequencies(count_packets: DataFrame) -> np.ndarray:
    """Sum the per-shard histograms of n-gram counts. The last element is the total of all counts."""

    def decode_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {
                "tally": [
                    decode_packet(payload)[0]
                    for payload in batch["payload"].to_pylist()
                ]
            }
            for batch in batches
        )

    histograms = map_partitions(
        count_packets.filter(col("kind") == _TALLY),
        decode_histograms,
        "tally array<long>",
    )
    totals = histograms.agg(
        *(F.sum(col("tally")[n]) for n in range(MAX_DISCOUNTED_COUNT + 4))
    ).first()
    return np.array([total or 0 for total in totals])


def _make_table_builder(order: NgramOrder, min_head_count: int) -> Callable:
    """Return a function that builds a shard's table and emits its entries for the head table."""

    def build_shard_table(
        shard: int, packets: Iterator[tuple[int, Records]]
    ) -> Iterator[Columns]:
        grams, counts, lower_probs = joined(records for _, records in packets)
        contexts, masses = sum_by_key(
            _hash_ngrams(grams[:-1]),
            np.array([counts, order.discounted(counts), lower_probs]),
        )
        keys, counts = sum_by_key(_hash_ngrams(grams), counts)
        is_hot = find(order.head.contexts, contexts)[0]
        is_frequent = counts >= min_head_count
        yield encode_packet(
            shard,
            _TABLE,
            NgramTable(keys, counts, contexts[~is_hot], masses[:, ~is_hot]),
        )
        yield encode_packet(
            shard, _HEAD_GRAMS, (keys[is_frequent], counts[is_frequent])
        )
        shards = contexts[is_hot] % np.uint64(order.n_shards)
        yield from Routes.to(order.n_shards).scatter(
            shards, _HEAD_CONTEXTS, (contexts[is_hot], masses[:, is_hot])
        )

    return build_shard_table


def _build_head_table(
    table_packets: DataFrame, routes: Routes, hot: np.ndarray
) -> NgramTable:
    def sum_masses(
        shard: int, packets: Iterator[tuple[int, Records]]
    ) -> Iterator[Columns]:
        yield encode_packet(
            shard,
            _HEAD_CONTEXTS,
            sum_by_key(*joined(records for _, records in packets)),
        )

    totals = _collect_packets(
        routes.per_shard(
            table_packets.filter(col("kind") == _HEAD_CONTEXTS), sum_masses
        ),
        _HEAD_CONTEXTS,
    )
    grams = sum_by_key(
        *joined([NgramTable()[:2], *_collect_packets(table_packets, _HEAD_GRAMS)])
    )
    return NgramTable(
        *grams, *sum_by_key(*joined([(hot, np.zeros((3, len(hot)))), *totals]))
    )


def _collect_packets(packets: DataFrame, kind: int) -> list[Records]:
    """Collect and decode packets of one ``kind`` on the driver. Use only for kinds bounded by the head table size."""
    return [
        decode_packet(row.payload)
        for row in packets.filter(col("kind") == kind).collect()
    ]


def _table_to_packet_df(spark: SparkSession, table: NgramTable) -> DataFrame:
    return spark.createDataFrame(
        pa.table(encode_packet(0, _TABLE, table)), PACKET_SCHEMA
    )


def _read_shards(spark: SparkSession, folder: str, n: int) -> DataFrame:
    return (
        spark.read.schema(PACKET_SCHEMA)
        .parquet(f"{folder}/order={n}")
        .filter(col("kind") == _TABLE)
    )


def _sum_over_tokens(
    texts: DataFrame,
    model: KatzModel,
    max_order: int,
    term_fn: Callable,
    output_cols: list[str],
) -> DataFrame:
    """Sum ``term_fn(counts, probs)`` over every lookup of every token, grouped by ``row``.

    Each token's lookup starts at ``max_order`` and backs off until its n-gram is found. ``probs`` holds
    a backoff weight for each miss and the probability for the match, so their product is ``P(w | h)``.
    """
    spark = texts.sparkSession
    n_shards = model.orders[0].n_shards
    routes = Routes.to(n_shards)

    def sum_by_row(row_keys: np.ndarray, values: np.ndarray) -> Records:
        starts = find_run_starts(row_keys)
        return row_keys[starts], np.add.reduceat(values, starts, axis=1)

    def dispatch_lookups(
        grams: np.ndarray, row_keys: np.ndarray, partial_sums: list[Records]
    ) -> Iterator[Columns]:
        """Resolve frequent n-grams locally from the head table and route the rest to their shards."""
        order = model.orders[len(grams) - 1]
        in_head, head_idx = find(order.head.grams, _hash_ngrams(grams))
        representative_idx = np.full(len(order.head.grams), -1)
        representative_idx[head_idx] = np.flatnonzero(in_head)
        is_requested = representative_idx >= 0
        values = term_fn(
            *order.look_up(order.head, grams[:, representative_idx[is_requested]])
        )
        partial_sums.append(
            sum_by_row(
                row_keys[in_head],
                values.take((np.cumsum(is_requested) - 1)[head_idx], axis=1),
            )
        )
        grams = grams.compress(~in_head, axis=1)
        row_keys = row_keys[~in_head]
        yield from routes.scatter(order.shard_of(grams), _GRAMS, (grams, row_keys))

    def flush_sums(partial_sums: list[Records]) -> Iterator[Columns]:
        row_keys, values = sum_by_key(*joined(partial_sums))
        partial_sums.clear()
        yield from routes.scatter(
            row_keys % np.uint64(n_shards), _SUMS, (row_keys, values)
        )

    def dispatch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            grams, text_idx = _extract_ngrams(batch["text"], max_order)
            partial_sums: list[Records] = []
            yield from dispatch_lookups(
                grams, batch["row"].to_numpy().view(np.uint64)[text_idx], partial_sums
            )
            yield from flush_sums(partial_sums)

    def make_lookup_handler(order: NgramOrder) -> Callable:
        def handle_lookups(
            shard: int, packets: Iterator[tuple[int, Records]]
        ) -> Iterator[Columns]:
            table = NgramTable()
            for kind, records in merged(packets):
                if kind == _TABLE:
                    table = NgramTable(*records)
                elif kind == _SUMS:
                    yield from flush_sums([records])
                else:
                    grams, row_keys = records
                    counts, probs = order.look_up(table, grams)
                    partial_sums = [sum_by_row(row_keys, term_fn(counts, probs))]
                    if len(grams) > 1:
                        yield from dispatch_lookups(
                            grams[1:, counts == 0], row_keys[counts == 0], partial_sums
                        )
                    yield from flush_sums(partial_sums)

        return handle_lookups

    def merge_sums(
        shard: int, packets: Iterator[tuple[int, Records]]
    ) -> Iterator[Columns]:
        row_keys, values = sum_by_key(
            *joined(sum_by_key(*records) for _, records in merged(packets))
        )
        yield {
            "row": row_keys.view(np.int64),
            **dict(zip(output_cols, values, strict=True)),
        }

    def compute() -> DataFrame:
        packets = map_partitions(
            texts.select("row", "text"), dispatch_partition, PACKET_SCHEMA
        )
        for n in range(max_order, 0, -1):
            packets = routes.per_shard(
                packets,
                make_lookup_handler(model.orders[n - 1]),
                at_home=_read_shards(spark, model.folder, n),
            )
        return routes.per_shard(
            packets,
            merge_sums,
            ", ".join(["row long", *(f"{name} double" for name in output_cols)]),
        )

    return result_only(spark, compute)
