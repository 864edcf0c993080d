"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In
every round, a queue is credited its share of one window and emits as many whole tokens as its
credit covers. The fractional remainder is its deficit, which carries over to the next round. The
interleaved stream is split into windows, so only the last one needs padding.

After r rounds a queue has emitted floor(r * quantum) tokens, and the remainder is its deficit. Each
task can therefore compute its position in the schedule without waiting for earlier partitions.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fareweather.llm.corpus import text_hash, select_texts
from fareweather.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    split_by_bytes,
    split_by_key,
    to_byte_buffer,
    map_batches,
    run_starts,
)
from fareweather.llm.tokenizer import broadcast_tokenizer, word_encoder
from fareweather.sources.scratch import materialize

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
MAX_QUEUES = 128
# Credit uses fixed-point integer arithmetic so that all tasks compute the same schedule.
_CREDIT_PER_TOKEN = 1 << 16
_ENCODE_BATCH_BYTES = 3 << 20

_ENCODED_SCHEMA = (
    "doc_id bigint, source string, queue int, part int, before bigint, doc_tokens bigint, "
    "ids binary"
)
_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A deficit round-robin schedule, defined by each queue's token count and credit per round."""

    totals: Sequence[int]
    quanta: Sequence[int]

    @classmethod
    def plan(
        cls, totals: Sequence[int], target_shares: Sequence[float], round_tokens: int
    ) -> Self:
        """Assign ``target_shares`` to the first queues and split the remainder by token count."""
        other_totals = totals[len(target_shares) :]
        share_per_token = max(1 - sum(target_shares), 0) / max(sum(other_totals), 1)
        shares = [*target_shares, *(share_per_token * total for total in other_totals)]
        credit = round_tokens * _CREDIT_PER_TOKEN
        return cls(totals, [max(round(share * credit), 1) for share in shares])

    def round_of(self, queue: int, token_index: np.ndarray | int) -> np.ndarray | int:
        """Return the zero-based round in which the queue emits the token at ``token_index``."""
        return ((token_index + 1) * _CREDIT_PER_TOKEN - 1) // self.quanta[queue]

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens the queue has emitted after the given number of rounds."""
        total = self.totals[queue]
        credit = (
            np.minimum(rounds, self.round_of(queue, total) + 1) * self.quanta[queue]
        )
        return np.minimum(credit // _CREDIT_PER_TOKEN, total)

    def places(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Map a queue's ascending token indices to their positions in the packed stream."""
        rounds = self.round_of(queue, token_indices)
        round_starts = run_starts(rounds)
        sent_by_others = np.zeros(len(round_starts), np.int64)
        for other in range(len(self.totals)):
            if other != queue:
                sent_by_others += self.sent(
                    other, rounds[round_starts] + (other < queue)
                )
        return token_indices + np.repeat(
            sent_by_others, np.diff(round_starts, append=len(token_indices))
        )


def _encode_partition(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[Columns]:
    """Tokenize a sorted partition. ``before`` is each document's token offset in the partition."""
    encoder = word_encoder(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in split_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        bounds = encoded.word_bounds[encoded.text_bounds]
        ids = np.insert(encoded.ids, bounds[1:], end_id)
        bounds += np.arange(len(bounds))
        yield (
            *batch.select(["doc_id", "source", "queue"]),
            [partition_id] * batch.num_rows,
            token_offset + bounds[:-1],
            np.diff(bounds),
            to_binary_array(ids, bounds * ids.itemsize),
        )
        token_offset += len(ids)


def _split_documents(
    batches: Batches, schedule: RoundRobinSchedule, shifts: dict, window: int
) -> Iterator[Columns]:
    """Split documents into pieces wherever the schedule switches queue or a window ends."""
    for batch in split_by_bytes(batches, "ids"):
        partition_ids = batch["part"].to_numpy()
        queues = batch["queue"].to_numpy()
        for docs in split_by_key(
            batch, partition_ids.astype(np.int64) * len(schedule.totals) + queues
        ):
            partition_id = docs["part"][0].as_py()
            queue = docs["queue"][0].as_py()
            lengths = docs["doc_tokens"].to_numpy()
            doc_starts = np.cumsum(lengths) - lengths
            queue_offsets = shifts[partition_id, queue] + docs["before"].to_numpy()
            token_indices = np.arange(lengths.sum()) + np.repeat(
                queue_offsets - doc_starts, lengths
            )
            positions = schedule.places(queue, token_indices)
            piece_starts = np.union1d(
                doc_starts, run_starts(positions - token_indices, positions // window)
            )
            doc_indices = np.searchsorted(doc_starts, piece_starts, "right") - 1
            bounds = np.append(piece_starts, len(token_indices))

            id_bytes, _ = to_byte_buffer(docs["ids"])
            ids = id_bytes.view(f"u{len(id_bytes) // len(token_indices)}").astype("<u4")
            yield (
                *docs.select(["doc_id", "source", "doc_tokens"]).take(doc_indices),
                piece_starts - doc_starts[doc_indices],
                np.diff(bounds),
                *np.divmod(positions[piece_starts], window),
                to_binary_array(ids, bounds * ids.itemsize),
            )


def _assign_queues(
    docs: DataFrame, target_sources: Sequence[str], max_queues: int
) -> tuple[DataFrame, int]:
    """Assign documents to queues by source. Return the rows sorted by queue and the queue count."""
    source_counts = docs.select("source").dropna().groupBy("source").count()
    top_sources = [
        row.source
        for row in source_counts.orderBy(desc("count"), "source").take(max_queues)
    ]
    sources = [*target_sources, *sorted(set(top_sources) - set(target_sources))]
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    queue = when(position > 0, position - 1).otherwise(len(sources)).cast("int")
    sort_keys = ["queue", "doc_id", "text_hash", "source"]
    df = select_texts(
        docs, col("source").cast("string"), text_hash(), queue.alias("queue")
    )
    # Range partitioning spreads a skewed source across tasks. Adding the input partition id to the
    # key does the same for duplicate rows.
    df = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    return (
        df.sortWithinPartitions(*sort_keys).drop("text_hash", "origin"),
        len(sources) + 1,
    )


def pack_documents(
    docs: DataFrame,
    target_shares: Mapping[str, float] | None = None,
    window: int = CONTEXT_LENGTH,
    windows_per_round: int = 1,
    max_queues: int = MAX_QUEUES,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the
    document, ``length``, ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as
    little-endian 32-bit integers. The result is independent of input order and partitioning.

    ``target_shares`` maps sources to their share of each window. Other sources split the remainder
    by token count, so by default each window follows the corpus distribution. An exhausted queue's
    share goes to the remaining queues. A higher ``windows_per_round`` produces longer pieces, with
    the mixture met across that many windows. Sources in ``target_shares`` and the top
    ``max_queues`` sources by document count get a dedicated queue; all others, including null,
    share one.

    Null and empty texts are encoded as just ``end_id``; long texts span multiple sequences. Each
    queue is ordered by ``doc_id``, with nulls first and ties broken by text hash. Rows are not
    deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    target_shares = target_shares or {}
    if (
        min(target_shares.values(), default=1) <= 0
        or sum(target_shares.values()) > 1 + 1e-9
    ):
        raise ValueError("target shares must be positive and sum to at most 1")
    queued, n_queues = _assign_queues(docs, list(target_shares), max_queues)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encode = partial(_encode_partition, tokenizer=tokenizer, end_id=end_id)
    encoded = materialize(
        map_batches(queued, encode, _ENCODED_SCHEMA), compression="zstd"
    )

    # Safe to collect: rows are sorted by queue, so there are fewer groups than partitions + queues.
    totals = [0] * n_queues
    partition_totals = {}
    shifts = {}
    for partition_id, queue, n_tokens in sorted(
        encoded.groupBy("part", "queue").sum("doc_tokens").collect()
    ):
        shifts[partition_id, queue] = totals[queue] - partition_totals.get(
            partition_id, 0
        )
        totals[queue] += n_tokens
        partition_totals[partition_id] = (
            partition_totals.get(partition_id, 0) + n_tokens
        )
    schedule = RoundRobinSchedule.plan(
        totals, list(target_shares.values()), window * windows_per_round
    )
    split = partial(_split_documents, schedule=schedule, shifts=shifts, window=window)
    return map_batches(encoded, split, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``(sequence_id, n_tokens, input_ids, offsets)``.

    ``offsets`` holds the start of each piece, for masking attention between pieces. A short
    sequence is padded to ``window`` tokens, unless its length is a power of two.
    """

    def concat_and_pad(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            token_counts, sequences = [], []
            for chunks in batch["ids"]:
                ids = np.frombuffer(b"".join(chunks.as_py()), "<i4")
                padding = 0 if len(ids).bit_count() == 1 else window - len(ids)
                token_counts.append(len(ids))
                sequences.append(np.pad(ids, (0, padding), constant_values=pad_id))
            yield batch["sequence_id"], token_counts, sequences, batch["offset"]

    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return map_batches(
        grouped.select("sequence_id", "pieces.offset", "pieces.ids"),
        concat_and_pad,
        "sequence_id bigint, n_tokens bigint, input_ids array<int>, offsets array<bigint>",
    )
