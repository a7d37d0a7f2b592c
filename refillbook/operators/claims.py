"""Parse claim lines into receipts, prescriptions, events, drug lines and dispensings.

Claim files are order-dependent. An RE line starts a receipt, and an SH line starts a prescription
within it. Every valid CZ line (an event) is paired with every valid IY line (a drug line) of the
same prescription, and each pair is a dispensing.

One file may hold a third of all lines, so lines are never grouped by file alone. Line numbers are
bucketed into chunks (the ``strip`` column), and each file is split into sections at the first RE
line of each chunk. Sections contain whole receipts, so after one shuffle by section all remaining
work is partition-local. If a receipt has too many lines for one task, or a prescription may produce
too many pairs, its section falls back to distributed running totals and joins, which give the same
results.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.functions.columns import with_pushdown_barrier
from refillbook.functions.dates import era_date
from refillbook.functions.fields import has_record_type, with_fields
from refillbook.functions.numbers import read_amount, read_code, read_days
from refillbook.operators.joins import skew_join, with_group_aggregates
from refillbook.operators.ordering import (
    preceding_frame,
    cumulative_frame,
    with_running_totals,
)
from refillbook.operators.partitions import (
    stage_with_scaled_partitions,
    limit_split_size,
    repartition_by_row_count,
    scaled_shuffle_partitions,
    target_partition_count,
)
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import observe_metrics

CHUNK_SIZE_SETTING = "spark.refillbook.stripLines"
DEFAULT_CHUNK_SIZE = 16_384

# Header fields of an RE line, which apply to every line of the receipt.
RECEIPT_FIELDS = {
    "receipt_no": "c01",
    "claim_month": "c03",
    "person_name": "c04",
    "sex": "c05",
    "birth": "c06",
    "hospital_code": "c11",
    "hospital": "c12",
}

# Form classes whose amounts are per day. All other classes report totals.
DAILY_FORM_CLASSES = ("1", "3")

_LINE_COLUMNS = ("file_id", "line_no", "line_text")
_PRESCRIPTION_KEY = ("file_id", "sh_line")
_SECTION_KEY = ("file_id", "section")

_DRUG_STRUCT_SQL = "struct(line_no, drug_code, amount)"
_REJECT_REASON_SQL = """
    CASE WHEN drug IS NOT NULL THEN NULL
         WHEN re_line IS NULL THEN 'outside_receipt'
         WHEN sh_line IS NULL THEN 'outside_prescription'
         WHEN is_event OR is_drug THEN 'no_partner'
         WHEN record_type = 'CZ' THEN if(cz_date IS NULL, 'bad_date', 'bad_days')
         ELSE if(drug_code IS NULL, 'bad_code', 'bad_amount') END"""


def get_chunk_size(spark: SparkSession) -> int:
    """Return the configured line numbers per chunk, which is also the approximate section size."""
    return int(spark.conf.get(CHUNK_SIZE_SETTING, str(DEFAULT_CHUNK_SIZE)))


def line_chunk_id(chunk_size: int) -> Column:
    """Return the chunk ID of ``line_no`` for the given chunk size."""
    return F.expr(f"line_no div {chunk_size:d} - int(line_no % {chunk_size:d} < 0)")


def configured_chunk_id(spark: SparkSession) -> Column:
    """Return the chunk ID of ``line_no`` for the session's configured chunk size."""
    return line_chunk_id(get_chunk_size(spark))


def parse_receipt_headers(lines: DataFrame) -> DataFrame:
    """Parse RE lines into named columns. No segmentation is required."""
    return _with_record_fields(lines.filter(has_record_type("RE"))).selectExpr(
        *[name for name in lines.columns if name != "line_text"],
        *[f"{field} AS {name}" for name, field in RECEIPT_FIELDS.items()],
    )


def get_drug_code_lines(lines: DataFrame) -> DataFrame:
    """Return all IY lines with a valid ``drug_code``, regardless of position or amount."""
    drugs = with_fields(lines.filter(has_record_type("IY")), 2)
    return drugs.withColumn(
        "drug_code", with_pushdown_barrier(read_code("c02"))
    ).dropna(subset="drug_code")


class Claims(ABC):
    """Segmented claim lines, as returned by :func:`segment`.

    ``records`` has one row per line. ``re_line`` and ``sh_line`` are the line numbers of the
    enclosing receipt and prescription headers, or null if there is none. Each record also has the
    receipt's fields, the prescription's ``form_class`` and, for events and drug lines, its parsed
    values. Extra input columns, such as ``payer``, are forward-filled from the RE line.
    """

    def __init__(self, labeled_lines: DataFrame):
        is_cz = F.expr("record_type = 'CZ'")
        is_iy = F.expr("record_type = 'IY'")
        self.records = labeled_lines.withColumns(
            {
                "sh_line": F.expr("if(re_line IS NULL, NULL, sh_line)"),
                "cz_date": F.when(is_cz, era_date("c03")),
                "days": F.when(is_cz, read_days("c05")),
                "drug_code": F.when(is_iy, read_code("c02")),
                "amount": F.when(is_iy, read_amount("c03")),
            }
        ).selectExpr(
            "*",
            f"(form_class IN {DAILY_FORM_CLASSES}) IS TRUE AS is_daily",
            "sh_line IS NOT NULL AND cz_date IS NOT NULL AND days IS NOT NULL AS is_event",
            "sh_line IS NOT NULL AND drug_code IS NOT NULL AND amount IS NOT NULL AS is_drug",
        )

    def outcomes(self) -> DataFrame:
        """Return one row per dispensing, plus one per rejected CZ or IY line.

        A dispensing is the event record with ``cz_line``, ``iy_line``, ``drug_code``, ``amount``
        and ``quantity``. Lines that belong to no dispensing have a reject ``reason``.
        """
        quantity = F.expr("cast(drug.amount * if(is_daily, days, 1) AS decimal(18,5))")
        return self._paired().withColumns(
            {
                "reason": F.expr(_REJECT_REASON_SQL),
                "cz_line": F.col("line_no"),
                "iy_line": F.col("drug.line_no"),
                "drug_code": F.col("drug.drug_code"),
                "amount": F.col("drug.amount"),
                "quantity": quantity,
            }
        )

    @abstractmethod
    def with_receipt_values(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add aggregates per receipt and ``keys`` to a DataFrame derived from ``records``."""

    @abstractmethod
    def with_receipt_count(
        self, df: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        """Add an inclusive running count of lines matching ``condition`` within each receipt."""

    @abstractmethod
    def per_receipt(
        self, df: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate rows derived from ``records`` by ``file_id``, ``re_line`` and ``group_cols``."""

    @abstractmethod
    def _paired(self) -> DataFrame:
        """Pair each event with every ``drug`` in its prescription. Unpaired lines get null."""

    def _details(self) -> DataFrame:
        return self.records.filter("record_type IN ('CZ', 'IY')")


class _SectionPartitionedClaims(Claims):
    """Claims partitioned by section, so per-receipt operations need no further shuffle."""

    def __init__(self, sectioned: DataFrame, line_count: int):
        window_sql = (
            "PARTITION BY file_id, section ORDER BY line_no ROWS UNBOUNDED PRECEDING"
        )
        header_cols = {
            name: F.expr(
                f"max_by({value}, if({is_header}, line_no, NULL)) OVER ({window_sql})"
            )
            for is_header, fields in _header_specs(sectioned.drop("section"))
            for name, value in fields.items()
        }
        partitioned = repartition_by_row_count(sectioned, line_count, *_SECTION_KEY)
        super().__init__(_with_record_fields(partitioned).withColumns(header_cols))

    def with_receipt_values(self, df, keys, **aggregates):
        window = Window.partitionBy(*_SECTION_KEY, "re_line", *keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_receipt_count(self, df, condition, output_col):
        window = cumulative_frame(
            Window.partitionBy(*_SECTION_KEY, "re_line").orderBy("line_no")
        )
        return df.withColumn(output_col, F.sum(condition.cast("long")).over(window))

    def per_receipt(self, df, group_cols, *aggregates):
        return (
            df.groupBy(*_SECTION_KEY, "re_line", *group_cols)
            .agg(*aggregates)
            .drop("section")
        )

    def _paired(self):
        # Events sort last, so only their frames include drug lines. Cost is linear in the output.
        window = Window.partitionBy(*_SECTION_KEY, "sh_line").orderBy(
            F.expr("int(is_event)")
        )
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        pairing_cols = {
            "_drugs": F.expr(
                f"collect_list(if(is_drug, {_DRUG_STRUCT_SQL}, NULL))"
            ).over(preceding_window),
            "_has_event": F.max("is_event").over(full_window),
        }
        return (
            self._details()
            .withColumns(pairing_cols)
            .filter("NOT (is_drug AND _has_event)")
            .withColumn("drug", F.explode_outer("_drugs"))
            .drop(*pairing_cols)
        )


class _SplitClaims(Claims):
    """Claims whose receipts may span many tasks. Records are staged and processed with joins."""

    def __init__(self, lines: DataFrame, line_count: int):
        def build_header(is_header: str, fields: dict[str, str]) -> Column:
            fields_sql = ", ".join(
                f"{value} AS {name}" for name, value in fields.items()
            )
            return F.expr(
                f"if({is_header}, struct(line_no, struct({fields_sql}) AS has), NULL)"
            )

        receipt, prescription = (build_header(*spec) for spec in _header_specs(lines))
        parsed = _with_record_fields(lines)
        labeled_lines = with_running_totals(
            parsed,
            ["file_id"],
            "line_no",
            configured_chunk_id(lines.sparkSession),
            _receipt=(F.max, receipt),
            _prescription=(F.max, prescription),
        )
        line_cols = [
            name
            for name in parsed.columns
            if name in _LINE_COLUMNS or name not in lines.columns
        ]
        super().__init__(
            labeled_lines.select(*line_cols, "_receipt.has.*", "_prescription.has.*")
        )
        self._line_count = line_count
        with scaled_shuffle_partitions(lines.sparkSession, line_count):
            self.records = stage(self.records)

    def with_receipt_values(self, df, keys, **aggregates):
        return with_group_aggregates(df, ["file_id", "re_line", *keys], **aggregates)

    def with_receipt_count(self, df, condition, output_col):
        aggregates = {output_col: (F.sum, condition.cast("long"))}
        chunk_id = configured_chunk_id(df.sparkSession)
        return with_running_totals(
            df, ["file_id", "re_line"], "line_no", chunk_id, **aggregates
        )

    def per_receipt(self, df, group_cols, *aggregates):
        return df.groupBy("file_id", "re_line", *group_cols).agg(*aggregates)

    def _paired(self):
        # Salt the larger side of each prescription and replicate the smaller side to every salt.
        spark = self.records.sparkSession
        count_aggs = {
            "_events": F.count_if("is_event"),
            "_drugs": F.count_if("is_drug"),
        }
        with_counts = with_group_aggregates(
            self._details(), _PRESCRIPTION_KEY, **count_aggs
        )
        details = stage_with_scaled_partitions(with_counts, self._line_count)
        is_paired = F.expr("(is_event OR is_drug) AND least(_events, _drugs) > 0")
        target_salts = f"ceil(_events / {get_chunk_size(spark)} * _drugs)"
        num_partitions = target_partition_count(spark, self._line_count)
        num_salts = f"least({target_salts}, {num_partitions})"
        salts_sql = f"""if(is_event = (_events > _drugs),
            array(pmod(xxhash64(line_no), {num_salts})), sequence(0L, {num_salts} - 1))"""
        salted = details.filter(is_paired).withColumn(
            "_lane", F.explode(F.expr(salts_sql))
        )
        join_keys = [*_PRESCRIPTION_KEY, "_lane"]
        drugs = salted.filter("is_drug").selectExpr(
            *join_keys, f"{_DRUG_STRUCT_SQL} AS drug"
        )
        partitioned_events = salted.filter("is_event").repartition(
            num_partitions, *join_keys
        )
        pairs = partitioned_events.join(
            drugs.repartition(num_partitions, *join_keys), join_keys
        )
        unpaired = details.filter(~is_paired)
        return pairs.unionByName(unpaired, allowMissingColumns=True).drop(
            "_lane", *count_aggs
        )


class _MixedClaims(Claims):
    """Union of section-partitioned and split claims, distinguished by ``is_split``.

    Spark pushes filters on that literal through the union, so each branch keeps its own plan.
    """

    def __init__(self, sectioned: _SectionPartitionedClaims, split: _SplitClaims):
        self._routes = {False: sectioned, True: split}
        self.records = self._by_route(lambda claims, _: claims.records)

    def _by_route(self, transform: Callable[[Claims, Column], DataFrame]) -> DataFrame:
        sectioned_df, split_df = (
            transform(claims, F.col("is_split") == is_split).withColumn(
                "is_split", F.lit(is_split)
            )
            for is_split, claims in self._routes.items()
        )
        return sectioned_df.unionByName(split_df, allowMissingColumns=True)

    def with_receipt_values(self, df, keys, **aggregates):
        return self._by_route(
            lambda claims, in_route: claims.with_receipt_values(
                df.filter(in_route), keys, **aggregates
            )
        )

    def with_receipt_count(self, df, condition, output_col):
        return self._by_route(
            lambda claims, in_route: claims.with_receipt_count(
                df.filter(in_route), condition, output_col
            )
        )

    def per_receipt(self, df, group_cols, *aggregates):
        return self._by_route(
            lambda claims, in_route: claims.per_receipt(
                df.filter(in_route), group_cols, *aggregates
            )
        ).drop("is_split")

    def _paired(self):
        return self._by_route(lambda claims, _: claims._paired())


def _with_record_fields(lines: DataFrame) -> DataFrame:
    return with_fields(lines, 0, 1, 2, 3, 4, 5, 6, 11, 12).withColumnRenamed(
        "c00", "record_type"
    )


def _header_specs(lines: DataFrame) -> list[tuple[str, dict[str, str]]]:
    """Return the SQL header predicate and forward-filled fields for receipts and prescriptions.

    An RE line also acts as an empty prescription header, which closes the last prescription of the
    previous receipt.
    """
    extra_cols = {name: name for name in lines.columns if name not in _LINE_COLUMNS}
    prescription_fields = {
        "sh_line": "if(record_type = 'SH', line_no, NULL)",
        "form_class": "if(record_type = 'SH', c02, NULL)",
    }
    return [
        ("record_type = 'RE'", {"re_line": "line_no"} | RECEIPT_FIELDS | extra_cols),
        ("record_type IN ('RE', 'SH')", prescription_fields),
    ]


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Return one row per file and chunk, with its ``line_count`` and an ``is_long`` flag.

    Lines before ``cut_line`` belong to the section of ``earlier_strip``. A chunk is flagged if its
    section has run for more than one chunk's worth of lines without an RE line, or if an eighth of
    its 64 blocks contain lines but start no prescription. In other chunks a prescription spans at
    most about a quarter of a chunk, which bounds its pair count.
    """
    chunk_size = get_chunk_size(lines.sparkSession)
    block_size = max(ceil(chunk_size / 64), 32)
    block_bit = F.expr(
        f"shiftleft(1L, int(pmod(line_no, {chunk_size}) div {block_size}))"
    )
    header_mask = F.bit_or(F.when(has_record_type("RE", "SH"), block_bit).otherwise(0))
    headerless_blocks = F.bit_count(F.bit_or(block_bit)) - F.bit_count(header_mask)

    file_window = Window.partitionBy("file_id").orderBy("strip")
    section_window = cumulative_frame(
        Window.partitionBy("file_id", "earlier_strip").orderBy("strip")
    )
    prev_boundary_chunk = F.expr("max(if(cut_line IS NULL, NULL, strip))").over(
        preceding_frame(file_window)
    )
    overflow_lines = F.expr("sum(if(cut_line IS NULL, line_count, 0))").over(
        section_window
    )
    return (
        lines.groupBy("file_id", line_chunk_id(chunk_size).alias("strip"))
        .agg(
            F.min(F.when(has_record_type("RE"), F.col("line_no"))).alias("cut_line"),
            F.count("*").alias("line_count"),
            F.least(headerless_blocks * block_size, F.count("*")).alias("closed_lines"),
        )
        .withColumn(
            "earlier_strip",
            F.coalesce(prev_boundary_chunk, F.first("strip").over(file_window)),
        )
        .withColumn(
            "is_long",
            (overflow_lines > chunk_size) | (F.col("closed_lines") > 8 * block_size),
        )
    )


def _section_boundaries(chunks: DataFrame) -> DataFrame:
    """Return the chunks that are not first in their file or are flagged ``is_long``."""
    boundaries = chunks.filter("strip > earlier_strip OR is_long")
    return boundaries.select("file_id", "strip", "cut_line", "earlier_strip", "is_long")


def segment(
    lines: DataFrame, record_types: Sequence[str] | None = ("SH", "CZ", "IY")
) -> Claims:
    """Segment the RE lines and the lines of the given record types, or all lines for ``None``.

    ``lines`` must have ``file_id``, ``line_no`` and ``line_text``. It is scanned eagerly to find
    the section boundaries, which Spark broadcasts if their staged size allows and shuffles
    otherwise. The same scan counts the lines, which determines the read and sort parallelism.
    """
    if record_types is not None:
        lines = lines.filter(has_record_type("RE", *record_types))
    chunks, observation = observe_metrics(
        _summarize_chunks(lines), lines=F.sum("line_count")
    )
    boundaries, _, metrics = stage_with_metrics(
        _section_boundaries(chunks), long_strips=F.count_if("is_long")
    )
    line_count = observation.get["lines"] or 0
    limit_split_size(lines.sparkSession, line_count)
    section_sql = (
        "if(line_no >= cut_line, strip, coalesce(earlier_strip, strip)) AS section"
    )
    sectioned = (
        lines.withColumn("strip", configured_chunk_id(lines.sparkSession))
        .join(boundaries, ["file_id", "strip"], "left")
        .selectExpr(*lines.columns, section_sql)
    )
    if not metrics["long_strips"]:
        return _SectionPartitionedClaims(sectioned, line_count)

    affected_section = F.explode(F.array("earlier_strip", "strip")).alias("section")
    oversized = stage(
        boundaries.filter("is_long").select("file_id", affected_section).distinct()
    )
    oversized_lines = skew_join(sectioned, oversized, _SECTION_KEY, "left_semi")
    split_lines, split_count, _ = stage_with_metrics(oversized_lines.drop("section"))
    return _MixedClaims(
        _SectionPartitionedClaims(
            skew_join(sectioned, oversized, _SECTION_KEY, "left_anti"), line_count
        ),
        _SplitClaims(split_lines, split_count),
    )


def events(lines: DataFrame) -> DataFrame:
    """Return the CZ lines within a prescription that have a valid ``cz_date`` and ``days``."""
    return segment(lines, ["SH", "CZ"]).records.filter("is_event")


def drug_lines(lines: DataFrame) -> DataFrame:
    """Return the IY lines within a prescription that have a valid ``drug_code`` and ``amount``."""
    return segment(lines, ["SH", "IY"]).records.filter("is_drug")


def dispensings(lines: DataFrame) -> DataFrame:
    """Return one row per pair of event and drug line in the same prescription."""
    return segment(lines).outcomes().filter("iy_line IS NOT NULL")
