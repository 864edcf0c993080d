"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short run of whole pre-tokens, and each node stores
the character and token counts of its subtree. An edit locates the affected leaves by character
offset, including one character of context on each side, re-encodes only those leaves and updates
their ancestors' sums. The root holds the document's token count.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise, repeat, zip_longest
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from fareweather.llm.corpus import select_texts
from fareweather.llm.tasks import Batches, Columns, split_by_bytes, map_batches
from fareweather.llm.tokenizer import (
    Encoded,
    WordEncoder,
    broadcast_tokenizer,
    word_encoder,
)
from fareweather.operators.joins import lookup_join
from fareweather.sources.scratch import materialize

LEAF_WORDS = 16
HISTORY_BYTES = 1 << 16
# Per-edit overhead used to estimate the size of an edit history, excluding the replacement text.
_BYTES_PER_EDIT = 32
TREE_SCHEMA = (
    "doc_id bigint, text string, char_sums array<int>, token_sums array<int>, "
    "n_tokens bigint, first_tokens bigint, n_edits bigint, reencoded_chars bigint"
)
_TREE_COLUMNS = [field.split()[0] for field in TREE_SCHEMA.split(", ")]
EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

# The character count and token count of a leaf.
type Leaf = Sequence[int]


@dataclass
class SegmentTree:
    """Sums in heap order: node 1 is the root, and the second half of each list holds the leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> Self:
        capacity = 1 << (len(leaves) - 1).bit_length()
        padded = [(0, 0)] * capacity + [*leaves] + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*padded, strict=True)))
        for node in range(capacity - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (or the last leaf) and its start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: Sequence[Leaf]) -> None:
        """Replace the leaf nodes from ``first`` to ``last``, inclusive, with ``leaves``."""
        target_nodes = range(first, last + 1)
        if len(leaves) > len(target_nodes):
            nodes = list(zip(self.chars, self.tokens, strict=True))
            spliced = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            rebuilt_tree = self.over([leaf for leaf in spliced if leaf[0]])
            self.chars, self.tokens = rebuilt_tree.chars, rebuilt_tree.tokens
            return
        for node, leaf in zip_longest(target_nodes, leaves, fillvalue=(0, 0)):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)


def _split_into_leaves(
    encoded: Encoded, leaf_counts: Iterable[int]
) -> Iterator[list[Leaf]]:
    """Split each text into its target number of leaves, or more if they would be too large."""
    char_offsets = np.cumulative_sum(
        pc.utf8_length(encoded.words).to_numpy(), include_initial=True
    )
    prefix_sums = np.column_stack([char_offsets, encoded.word_bounds])
    for (start, end), leaf_count in zip(
        pairwise(encoded.text_bounds.tolist()), leaf_counts
    ):
        leaf_size = math.ceil((end - start) / leaf_count)
        boundaries = prefix_sums[
            [
                *range(
                    start,
                    end,
                    leaf_size if 0 < leaf_size <= 2 * LEAF_WORDS else LEAF_WORDS,
                ),
                end,
            ]
        ]
        yield (boundaries[1:] - boundaries[:-1]).tolist()


def _apply_text_edit(row: dict, edit: dict) -> tuple[str, int, int]:
    """Edit the row's text in place. Return the affected leaves' new text, first node and last node."""
    text, tree = row["text"], row["tree"]
    start = min(max(edit["start"], 0), len(text))
    end = min(start + max(edit["length"] or 0, 0), len(text))
    replacement = edit["replacement"] or ""
    # A leaf boundary depends on its two adjacent characters, so it holds only if both are unchanged.
    first, first_start = tree.locate(max(start - 1, 0))
    last, last_start = tree.locate(end)
    row["text"] = text[:start] + replacement + text[end:]
    return (
        text[first_start:start]
        + replacement
        + text[end : last_start + tree.chars[last]],
        first,
        last,
    )


def _apply_edit_round(
    row_edits: Sequence[tuple[dict, dict]], encoder: WordEncoder
) -> None:
    """Apply one edit per row and re-encode all affected regions in a single call."""
    regions = [_apply_text_edit(row, edit) for row, edit in row_edits]
    encoded = encoder.encode(pa.array([text for text, _, _ in regions], pa.string()))
    region_leaves = _split_into_leaves(
        encoded, (last - first + 1 for _, first, last in regions)
    )
    for (row, _), (text, first, last), new_leaves in zip(
        row_edits, regions, region_leaves, strict=True
    ):
        row["tree"].replace(first, last, new_leaves)
        row["n_edits"] += 1
        row["reencoded_chars"] += len(text)


def _build_tree_batches(batches: Batches, tokenizer: Broadcast) -> Iterator[Columns]:
    encoder = word_encoder(tokenizer.value)
    for batch in split_by_bytes(batches, "text"):
        trees = list(
            map(
                SegmentTree.over,
                _split_into_leaves(encoder.encode(batch["text"]), repeat(1)),
            )
        )
        char_sums, token_sums = [tree.chars for tree in trees], [
            tree.tokens for tree in trees
        ]
        token_counts = [sums[1] for sums in token_sums]
        zeros = [0] * len(trees)
        yield batch["doc_id"], batch[
            "text"
        ], char_sums, token_sums, token_counts, token_counts, zeros, zeros


def _unpack_row(row: dict) -> dict:
    return row | {"tree": SegmentTree(row["char_sums"], row["token_sums"])}


def _pack_rows(rows: Sequence[dict]) -> Columns:
    for row in rows:
        tree = row["tree"]
        row.update(
            char_sums=tree.chars, token_sums=tree.tokens, n_tokens=tree.tokens[1]
        )
    return [[row[name] for row in rows] for name in _TREE_COLUMNS]


def _apply_edit_batches(batches: Batches, tokenizer: Broadcast) -> Iterator[Columns]:
    encoder = word_encoder(tokenizer.value)
    for batch in split_by_bytes(batches, "text"):
        rows = list(map(_unpack_row, batch.to_pylist()))
        for edits in zip_longest(*(row["edits"] or () for row in rows)):
            row_edits = zip(rows, edits, strict=True)
            _apply_edit_round(
                [(row, e) for row, e in row_edits if e and e["start"] is not None],
                encoder,
            )
        yield _pack_rows(rows)


def _replay_partition(batches: Batches, tokenizer: Broadcast) -> Iterator[Columns]:
    """Replay edits with one tree in memory at a time. Each tree must be sorted before its edits."""
    encoder = word_encoder(tokenizer.value)
    records = (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    )
    for digest, history in groupby(records, itemgetter("digest")):
        row = _unpack_row(next(history)["stored"])
        for record in history:
            _apply_edit_round([(row, record["edit"])], encoder)
        yield [digest], *_pack_rows([row])


def build_token_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each document once and return its tree as a ``TREE_SCHEMA`` row, meant to be stored.

    ``n_tokens`` is the current count and ``first_tokens`` is the count before any edits.
    ``n_edits`` and ``reencoded_chars`` are running totals of edits and re-encoded characters.

    Null and empty texts have no tokens, and long texts are not truncated. Each row gets its own
    tree regardless of its id. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    return map_batches(
        select_texts(docs),
        partial(_build_tree_batches, tokenizer=tokenizer),
        TREE_SCHEMA,
    )


def apply_edits(
    trees: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply each row's ``edits`` to the output of ``build_token_trees`` without a shuffle.

    ``edits`` has type ``EDITS_TYPE``. An edit replaces ``length`` code points at ``start``, a
    zero-based offset into the text produced by the preceding edits. Ranges are clamped to the text.
    A null length is treated as 0 and a null replacement as empty; a null array, edit or start is a
    no-op.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)
    tree_edits_df = trees.select(*_TREE_COLUMNS, edits.cast(EDITS_TYPE).alias("edits"))
    return map_batches(
        tree_edits_df, partial(_apply_edit_batches, tokenizer=tokenizer), TREE_SCHEMA
    )


def _replay_edit_log(
    trees: DataFrame, edit_log: DataFrame, tokenizer_path: str | None
) -> DataFrame:
    """Apply ``(doc_id, edit)`` rows one at a time. Identical trees share a single replay."""
    tree_struct = struct(*_TREE_COLUMNS).alias("stored")
    hashed_df = trees.select(
        "doc_id", sha2(to_json(tree_struct), 256).alias("digest"), tree_struct
    )
    distinct_df = materialize(hashed_df.dropDuplicates(["digest"]))
    edits_df = lookup_join(edit_log, distinct_df.drop("stored"), ["doc_id"], "inner")
    records_df = distinct_df.unionByName(
        edits_df, allowMissingColumns=True
    ).repartition("digest")
    replay_fn = partial(
        _replay_partition,
        tokenizer=broadcast_tokenizer(trees.sparkSession, tokenizer_path),
    )
    sorted_df = records_df.sortWithinPartitions("digest", asc_nulls_first("edit"))
    edited_df = materialize(
        map_batches(sorted_df, replay_fn, f"digest string, {TREE_SCHEMA}")
    )
    return hashed_df.select("digest").join(edited_df, "digest").drop("digest")


def apply_edit_log(
    trees: DataFrame,
    edit_log: DataFrame,
    tokenizer_path: str | None = None,
    history_bytes: int = HISTORY_BYTES,
) -> DataFrame:
    """Apply a table of ``(doc_id, edit_no, start, length, replacement)`` as in ``apply_edits``.

    A document's edits are applied to every tree with its id in ``edit_no`` order, with nulls first
    and ties broken by the other columns. Edits with null or unknown ids are ignored.

    An edit history of up to ``history_bytes`` is collected into its document's row. A larger one is
    never fully loaded into memory: Spark sorts it, spilling to disk if needed, and it is replayed
    as a stream. Each edit depends on the previous one, so one document's edits cannot run in
    parallel.
    """
    edit_struct = struct(
        "edit_no",
        *(col(name).cast("bigint").alias(name) for name in ("start", "length")),
        col("replacement").cast("string").alias("replacement"),
    )
    edit_log = edit_log.dropna(subset=["doc_id", "start"]).select(
        "doc_id", edit_struct.alias("edit")
    )
    history_size = F.sum(
        zeroifnull(octet_length("edit.replacement")) + _BYTES_PER_EDIT
    ).alias("size")
    history_sizes_df = edit_log.groupBy("doc_id").agg(history_size)
    hot_keys_df = materialize(
        history_sizes_df.filter(col("size") > history_bytes).drop("size")
    )

    def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, hot_keys_df, ["doc_id"], how)

    sorted_edits = transform(
        sort_array(collect_list("edit")), lambda e: e.dropFields("edit_no")
    )
    cold_edits_df = (
        join_hot_keys(edit_log, "left_anti")
        .groupBy("doc_id")
        .agg(sorted_edits.alias("edits"))
    )
    trees = trees.select(_TREE_COLUMNS)
    cold_trees_df = join_hot_keys(trees, "left_anti").join(
        materialize(cold_edits_df), "doc_id", "left"
    )
    edited_df = apply_edits(cold_trees_df, col("edits"), tokenizer_path)
    if hot_keys_df.isEmpty():
        return edited_df
    hot_trees_df = materialize(join_hot_keys(trees, "left_semi"))
    return edited_df.union(_replay_edit_log(hot_trees_df, edit_log, tokenizer_path))
