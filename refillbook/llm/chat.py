"""Parse raw chat transcripts into turns and render them in a canonical format.

A transcript is a set of ``conv_id``, ``position`` and ``text`` rows, each holding any number of
complete lines. Rows are processed in blocks of consecutive positions, so no task has to load a long
transcript in full. Each block of a multi-block transcript yields a transfer matrix of the best
score between every pair of states. The matrices are composed in a tree reduction, and a top-down
pass resolves the states at block boundaries, so the decoded path is as likely as that of a single
Viterbi pass.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.llm.ragged import Ragged
from refillbook.llm.tables import null_to_empty
from refillbook.llm.turn_model import (
    BLANK,
    FURTHER,
    HAS_PARAGRAPHS,
    HAS_SEPARATORS,
    NUM_LAYOUTS,
    LEAD_IN,
    LOSES_MARKERS,
    OPENING,
    STATES_PER_ROLE,
    TurnModel,
    compose_transfer_matrices,
    viterbi,
)
from refillbook.operators.joins import with_group_aggregates
from refillbook.operators.ordering import with_global_row_number
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.shipping import ship_library

BLOCK_POSITIONS = 256
# Only learn roles and speaker names that occur in at least 1 in N turns, to bound the model size.
RAREST_ROLE, RAREST_SPEAKER = 200, 1000

# Candidate speaker markers: "Name:", "### Name:", "**Name:**", "[Name]", "<|Name|>".
_SPEAKER_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_ ]{0,23}"
_MARKER_PATTERN = (
    rf"\A[ \t]*+(?:(?:[#>]{{1,6}} ?|\*\*)?{_SPEAKER_NAME_PATTERN}(?:\*\*)?[:：](?!//)(?:\*\*)?"
    rf"|[\[<]\|?{_SPEAKER_NAME_PATTERN}\|?[\]>]:?)"
)
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
_NUM_FEATURES = 4
_NUM_CATEGORIES = 1024
# Index of the feature holding the speaker ID from a line's marker (0 if there is no known speaker).
_SPEAKER_FEATURE = 1
# Boundary conditions for a complete transcript: fixed start state, unconstrained end state.
_DEFAULT_BOUNDARIES = {"entry": LEAD_IN, "last": None, "turns_before": 0}
_TURN_FIELDS = {
    "opened": pa.int32(),
    "role": pa.string(),
    "first": pa.int32(),
    "count": pa.int32(),
}


class ChatTemplate(NamedTuple):
    """Turn delimiters. A turn is rendered as start, role, newline, text, end, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"


def _trim_whitespace(text: Column) -> Column:
    # Trimming a character set requires a slow scan of the full text, and few texts need it.
    text_bytes = text.cast("binary")
    min_edge_byte = F.least(
        F.substring(text_bytes, 1, 1), F.substring(text_bytes, -1, 1)
    )
    return F.when(min_edge_byte > F.lit(b" "), text).otherwise(
        F.btrim(text, F.lit(_WHITESPACE_CHARS))
    )


def _split_lines(text: Column) -> Column:
    normalized = F.when(
        text.contains("\r"), F.regexp_replace(text, r"\r\n?", "\n")
    ).otherwise(text)
    return F.split(normalized, "\n")


def _extract_marker(line: Column) -> Column:
    return F.regexp_extract(line, _MARKER_PATTERN, 0)


def _extract_speaker_name(marker: Column) -> Column:
    return F.lower(F.regexp_replace(marker, r"\P{L}", ""))


def _line_features(line: Column, speakers: Sequence[str]) -> Column:
    """Return a line's length bucket, speaker ID, marker style and last-character category."""

    def hash_to_category(text: Column) -> Column:
        return F.pmod(F.xxhash64(text), F.lit(_NUM_CATEGORIES))

    def encode_marker(marker: Column) -> Column:
        speaker_id = F.array_position(
            F.lit(list(speakers)).cast("array<string>"), _extract_speaker_name(marker)
        )
        style = hash_to_category(F.regexp_replace(marker, r"[\p{L}\p{N}_\s]", ""))
        return F.when(
            (marker != "") & (speaker_id > 0), F.array(speaker_id, style)
        ).otherwise(F.lit([0, 0]))

    content = _trim_whitespace(line)
    return F.concat(
        F.array(F.ceil(F.log2(F.length(content) + 1))),
        # Bind the marker to a lambda argument so it is only extracted once.
        F.transform(F.array(_extract_marker(line)), encode_marker)[0],
        F.array(
            hash_to_category(
                F.regexp_replace(F.right(content, F.lit(1)), r"[\p{L}\p{N}]", "a")
            )
        ),
    )


def _select_positioned_rows(df: DataFrame, *columns: str) -> DataFrame:
    position = F.coalesce(F.col("position").cast("long"), F.lit(0))
    return df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        position.alias("position"),
        null_to_empty("text").alias("text"),
        *columns,
    )


def _get_frequent_names(name_counts: DataFrame, max_names: int) -> tuple[str, ...]:
    """Return each ``name`` with at least ``1 / max_names`` of all ``turns``, most common first."""
    names, _, metrics = stage_with_metrics(
        name_counts, total=F.zeroifnull(F.sum("turns"))
    )
    rows = names.filter(F.col("turns") * max_names >= metrics["total"]).collect()
    return tuple(
        row.name for row in sorted(rows, key=lambda row: (-row.turns, row.name))
    )


def _detect_speakers(turns: DataFrame) -> tuple[str, ...]:
    """Return frequent marker names that mostly start a turn, unlike in-turn labels like "Note:"."""
    text = F.col("text")
    parts = F.array_prepend(
        _split_lines(F.regexp_replace(text, _MARKER_PATTERN, "")), text
    )
    markers = turns.select(F.posexplode(F.transform(parts, _extract_marker))).filter(
        "col <> ''"
    )
    name_counts = markers.groupBy(
        _extract_speaker_name(F.col("col")).alias("name")
    ).agg(F.count_if(F.col("pos") == 0).alias("turns"), F.count("*").alias("uses"))
    return _get_frequent_names(name_counts.filter("2 * turns > uses"), RAREST_SPEAKER)


def _featurize_turns(
    turns: DataFrame, roles: Sequence[str], speakers: Sequence[str]
) -> DataFrame:
    """Compute each turn's row number (``place``), layout, and per-line features and states."""

    def classify_line(features: Column, line_index: Column) -> Column:
        return (
            F.when(features[0] == 0, BLANK)
            .when(line_index == 0, OPENING)
            .otherwise(FURTHER)
        )

    features = F.transform(
        _split_lines(F.col("text")), lambda line: _line_features(line, speakers)
    )
    role_index = F.nullifzero(F.array_position(F.lit(list(roles)), F.col("role"))) - 1
    featurized = stage(
        turns.select(
            "conv_id",
            "position",
            F.xxhash64("role", "text").alias("tie"),
            role_index.alias("role_no"),
            features.alias("features"),
        ).withColumn("kinds", F.transform("features", classify_line))
    )
    layout_flags = {
        HAS_PARAGRAPHS: F.concat_ws("", "kinds").contains(f"{BLANK}{FURTHER}"),
        HAS_SEPARATORS: F.element_at("kinds", -1) == BLANK,
        LOSES_MARKERS: (F.col("kinds")[0] == OPENING)
        & (F.col("features")[0][_SPEAKER_FEATURE] == 0),
    }
    layout = F.bit_or(
        sum(flag * condition.cast("int") for flag, condition in layout_flags.items())
    )
    numbered = with_global_row_number(
        featurized, ["conv_id", "position", "tie"], "place"
    )
    states = F.transform(
        "kinds", lambda kind: STATES_PER_ROLE * F.col("role_no") + kind
    )
    with_layout = with_group_aggregates(numbered, ["conv_id"], layout=layout)
    return stage(
        with_layout.select(
            "conv_id", "place", "layout", "features", states.alias("states")
        )
    )


def fit_turn_model(turns: DataFrame, roles: Sequence[str] | None = None) -> TurnModel:
    """Fit a turn model on transcripts with one raw turn per row, labelled with its ``role``.

    Emissions and transitions are counted over all lines, and the model size depends only on
    ``roles``. This defaults to every role that occurs in at least 1 in ``RAREST_ROLE`` turns. Turns
    with a null or unlisted role are ignored. A model fitted on no turns has no known speakers, and
    parses a transcript as a single turn of the first role, or of ``user``.
    """
    turns = _select_positioned_rows(turns, "role").withColumn(
        "text", F.ltrim("text", F.lit(_WHITESPACE_CHARS))
    )
    role_counts = (
        turns.groupBy(F.col("role").alias("name"))
        .agg(F.count("*").alias("turns"))
        .dropna()
    )
    roles = tuple(roles or _get_frequent_names(role_counts, RAREST_ROLE) or ["user"])
    speakers = _detect_speakers(turns.filter(F.col("role").isin(*roles)))
    featurized = _featurize_turns(turns, roles, speakers)

    prev_turn_ends = featurized.selectExpr(
        "conv_id", "place + 1 AS place", "slice(states, -1, 1) AS last"
    )
    prev_states = F.concat(F.coalesce("last", F.lit([LEAD_IN])), "states").alias(
        "before"
    )
    counts_df = (
        featurized.join(prev_turn_ends, ["conv_id", "place"], "left")
        .select(F.inline(F.arrays_zip("features", "states", prev_states)), "layout")
        .select(
            F.posexplode(F.array_append("features", F.col("before"))),
            "layout",
            "states",
        )
        .dropna()
        .groupBy("pos", "col", "layout", "states")
        .count()
    )
    num_states = 1 + STATES_PER_ROLE * len(roles)
    counts = np.zeros((_NUM_FEATURES + 1, _NUM_CATEGORIES, NUM_LAYOUTS, num_states))
    for *index, count in counts_df.collect():
        counts[*index] = count
    transitions = counts[_NUM_FEATURES, :num_states].swapaxes(0, 1)
    emissions = counts[:_NUM_FEATURES]
    return TurnModel.from_counts(roles, speakers, transitions, emissions)


def _unpack_block_features(features: pa.Array) -> list[np.ndarray]:
    blocks = Ragged.from_arrow(features)
    return [blocks[i].reshape(-1, _NUM_FEATURES) for i in range(len(blocks))]


def _with_default_boundaries(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(value).cast("long") for name, value in _DEFAULT_BOUNDARIES.items()}
    )


def _find_multipart_transcripts(df: DataFrame, part_col: str) -> DataFrame:
    """Return the ``conv_id`` of each transcript with more than one distinct ``part_col`` value."""
    return (
        df.groupBy("conv_id")
        .agg((F.min(part_col) < F.max(part_col)).alias("cut"))
        .filter("cut")
    )


def _compute_block_boundaries(
    transfer_matrices: DataFrame, num_states: int, fan_in: int
) -> DataFrame:
    """Compute each block's boundary states (``entry`` and ``last``) and ``turns_before``."""

    def unpack_matrices(node: pa.Table) -> np.ndarray:
        return Ragged.from_arrow(node["passage"]).values.reshape(
            -1, 2, NUM_LAYOUTS, num_states, num_states
        )

    def compose_children(node: pa.Table) -> pa.Table:
        composed = compose_transfer_matrices(
            unpack_matrices(node.sort_by("block"))
        ).ravel()
        parent_key = {"conv_id": node["conv_id"][:1], "block": node["node"][:1]}
        return pa.table(parent_key | {"passage": [composed]})

    def resolve_child_boundaries(node: pa.Table) -> pa.Table:
        node = node.sort_by("block")
        start, end, turn_offset = (
            node[name][0].as_py() for name in _DEFAULT_BOUNDARIES
        )
        scores, turn_counts = unpack_matrices(node).swapaxes(0, 1)
        exit_states = viterbi(scores, start or LEAD_IN, end)
        entry_states = [start or LEAD_IN, *exit_states[:-1]]
        entry_idx, exit_idx = np.array([entry_states, exit_states]) % num_states
        new_turns = turn_counts[
            np.arange(len(exit_states)),
            exit_states[0] // num_states,
            entry_idx,
            exit_idx,
        ].astype(np.int64)
        turns_before = (turn_offset or 0) + np.cumsum(new_turns) - new_turns
        boundaries = {
            "entry": entry_states,
            "last": exit_states,
            "turns_before": turns_before,
        }
        return pa.table(
            {"conv_id": node["conv_id"], "block": node["block"]} | boundaries
        )

    nodes = transfer_matrices.withColumn("node", F.expr(f"block div {fan_in:d}"))
    with_boundaries = _with_default_boundaries(nodes)
    schema = with_boundaries.drop("passage", "node").schema.toNullable()
    multi_node_ids = stage_with_metrics(_find_multipart_transcripts(nodes, "node"))
    if multi_node_ids.row_count:
        node_groups = nodes.join(multi_node_ids.rows, "conv_id", "left_semi").groupBy(
            "conv_id", "node"
        )
        parent_boundaries = _compute_block_boundaries(
            stage(node_groups.applyInArrow(compose_children, transfer_matrices.schema)),
            num_states,
            fan_in,
        )
        with_boundaries = nodes.join(
            parent_boundaries.withColumnRenamed("block", "node"),
            ["conv_id", "node"],
            "left",
        )
    return stage(
        with_boundaries.groupBy("conv_id", "node").applyInArrow(
            resolve_child_boundaries, schema
        )
    )


def _compute_transfer_matrices(blocks: DataFrame, model: TurnModel) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_matrix(features: pa.Array) -> pa.Array:
        matrices = [
            model.passage(line_features).ravel()
            for line_features in _unpack_block_features(features)
        ]
        return pa.array(matrices, pa.list_(pa.float64()))

    return stage(
        blocks.select("conv_id", "block", compute_matrix("features").alias("passage"))
    )


def _decode_turn_parts(blocks: DataFrame, model: TurnModel) -> DataFrame:
    """Decode each block given its boundary states. The text is never sent to Python workers."""

    @F.arrow_udf("array<struct<opened: int, role: string, first: int, count: int>>")
    def decode_turns(
        features: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        paths = map(
            model.best_path,
            _unpack_block_features(features),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(
            list(map(model.turns, paths)), pa.list_(pa.struct(_TURN_FIELDS))
        )

    raw_text = F.array_join(F.slice("lines", F.col("first"), F.col("count")), "\n")
    speaker_id = F.col("features")[
        _NUM_FEATURES * (F.col("first") - 1) + _SPEAKER_FEATURE
    ]
    has_marker = (F.col("opened") > 0) & (speaker_id > 0)
    text = F.when(
        has_marker, F.regexp_replace(raw_text, _MARKER_PATTERN, "")
    ).otherwise(raw_text)
    turn_index = F.col("turns_before") + F.col("opened") - 1
    decoded = blocks.select("*", F.inline(decode_turns("features", "entry", "last")))
    return decoded.select(
        "conv_id", turn_index.alias("turn"), "role", "block", text.alias("text")
    )


def parse_transcripts(
    transcripts: DataFrame, model: TurnModel, block_positions: int = BLOCK_POSITIONS
) -> DataFrame:
    """Parse raw transcripts into turns: ``conv_id``, ``turn`` (0-based), ``role`` and ``text``.

    The text is trimmed, and its marker is stripped only if it names a speaker known to the model.
    Unmarked turns and lines that merely resemble a marker are classified from surrounding lines.

    A null text is treated as a blank line, and a blank transcript has no turns. A null position is
    treated as 0, ties on position are ordered by text, and duplicate rows are read once. Rows with
    a null ``conv_id`` are dropped. Extra columns are ignored, and empty input returns no rows.
    """
    ship_library(transcripts.sparkSession)
    sorted_texts = F.sort_array(F.collect_set(F.struct("position", "text")))["text"]
    features = F.transform("lines", lambda line: _line_features(line, model.speakers))
    blocks = stage(
        _select_positioned_rows(transcripts)
        .groupBy("conv_id", F.floor(F.col("position") / block_positions).alias("block"))
        .agg(_split_lines(F.array_join(sorted_texts, "\n")).alias("lines"))
        .withColumn("features", F.flatten(features))
    )
    multi_block_ids = stage_with_metrics(_find_multipart_transcripts(blocks, "block"))
    single_block_df = _with_default_boundaries(
        blocks.join(multi_block_ids.rows, "conv_id", "left_anti")
    )
    turns = _decode_turn_parts(single_block_df, model).drop("block")
    if multi_block_ids.row_count:
        multi_block_df = blocks.join(multi_block_ids.rows, "conv_id", "left_semi")
        boundaries = _compute_block_boundaries(
            _compute_transfer_matrices(multi_block_df, model),
            model.moves.shape[-1],
            max(block_positions, 16),
        )
        turn_parts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
        turns = turns.union(
            _decode_turn_parts(blocks.join(boundaries, ["conv_id", "block"]), model)
            .groupBy("conv_id", "turn", "role")
            .agg(F.array_join(turn_parts, "\n"))
        )
    return turns.withColumn("text", _trim_whitespace(F.col("text")))


def render_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Add each turn's ``rendered`` text and the span used to compute the training loss.

    Concatenating a conversation's rendered turns in order gives its training text. The span
    ``[loss_start, loss_end)`` uses 0-based code point offsets and covers the text and its end
    delimiter; both offsets are null unless the role is in ``loss_roles``. Delimiters inside a text
    are escaped with a zero-width space to prevent turn injection. A null role or text is rendered
    as empty, and existing columns with the output names are overwritten.
    """
    delimiter_pattern = "|".join(
        f"{re.escape(delimiter[0])}(?={re.escape(delimiter[1:])})"
        for delimiter in template
    )
    role, text = (
        F.regexp_replace(
            null_to_empty(name), delimiter_pattern, "$0\N{ZERO WIDTH SPACE}"
        )
        for name in ("role", "text")
    )
    header = F.concat(F.lit(template.start), role, F.lit("\n"))
    is_loss_role = F.col("role").isin(*loss_roles)
    rendered = turns.withColumn(
        "rendered", F.concat(header, text, F.lit(f"{template.end}\n"))
    )
    return rendered.withColumns(
        {
            "loss_start": F.when(is_loss_role, F.length(header)),
            "loss_end": F.when(is_loss_role, F.length("rendered") - 1),
        }
    )
