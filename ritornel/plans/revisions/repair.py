"""Repair of dangling foreign keys in a catalog.

A dangling nullable foreign key is set to null. A row with a dangling required foreign key is
quarantined, and quarantining a recording cascades to its credits, links and readings.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from ritornel.catalog import Catalog
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join
from ritornel.plans.quality.integrity import key_findings
from ritornel.schemas import CATALOG_TABLES, FOREIGN_KEYS, ForeignKey
from ritornel.session import map_concurrently
from ritornel.sources.scratch import materialize, materialize_with_count

NULLED = "nulled"
DANGLING = "dangling"
CASCADED = "cascaded"

_CHILD_TABLES = list(dict.fromkeys(fk.child for fk in FOREIGN_KEYS))


class RepairPlan(NamedTuple):
    """Ids that must no longer be referenced, and the ``faulty`` rows of each affected table.

    Each faulty row holds its original values plus ``reason`` and ``broken_column``.
    """

    lost_ids: DataFrame
    faulty: dict[str, DataFrame]

    def mend(self, table: str, df: DataFrame) -> DataFrame:
        """Apply the repair to ``df``, which holds some or all of the table's rows."""
        retained = _flag_broken_references(df, table, self.lost_ids).filter(
            f"coalesce(reason = '{NULLED}', true)"
        )
        nullable_fk_updates = {
            fk.column: when(isnull("reason"), col(fk.column))
            for fk in FOREIGN_KEYS
            if fk.child == table and _is_nullable(fk)
        }
        return retained.withColumns(nullable_fk_updates).select(*df.columns)

    def apply(self, catalog: Catalog) -> Catalog:
        """Return the repaired catalog. Tables without violations keep the same DataFrame object."""
        repaired_tables = {
            name: self.mend(name, catalog.table(name)) for name in self.faulty
        }
        return catalog.replace(**repaired_tables)


def plan_repair(catalog: Catalog) -> RepairPlan:
    """Find all foreign key violations.

    Child tables are joined to the small set of invalid ids, never to their parent tables.
    """
    findings = key_findings(catalog).dropna(subset="missing_id")
    missing = materialize(
        findings.selectExpr("key_no", "missing_id AS id", "false AS is_cascade")
    )
    orphans = _flag_broken_references(catalog.recording, "recording", missing).dropna(
        subset="reason"
    )
    fk_indexes = [
        fk_index for fk_index, fk in enumerate(FOREIGN_KEYS) if fk.parent == "recording"
    ]
    cascades = orphans.select(explode(lit(fk_indexes)), "recording_id", lit(True))
    invalid_ids = materialize(missing.union(cascades))

    def find_violations(table: str) -> tuple[DataFrame, int]:
        flagged = _flag_broken_references(catalog.table(table), table, invalid_ids)
        return materialize_with_count(flagged.dropna(subset="reason"))

    violations = zip(
        _CHILD_TABLES, map_concurrently(catalog.spark, find_violations, _CHILD_TABLES)
    )
    return RepairPlan(
        invalid_ids, {table: df for table, (df, count) in violations if count}
    )


def repair_report(original_catalog: Catalog, plan: RepairPlan) -> DataFrame:
    """Return each table's row counts before and after repair, and faulty row counts by reason."""

    def count_rows(table: str) -> DataFrame:
        reasons = original_catalog.table(table).selectExpr("string(NULL) AS reason")
        if table in plan.faulty:
            reasons = reasons.union(plan.faulty[table].select("reason"))
        return reasons.selectExpr(
            f"'{table}' AS table_name",
            "count_if(reason IS NULL) AS rows_before",
            *(
                f"count_if(reason = '{reason}') AS num_{reason}"
                for reason in (NULLED, DANGLING, CASCADED)
            ),
        )

    report = union_all(map(count_rows, CATALOG_TABLES))
    return report.withColumn(
        "rows_after", expr("rows_before - num_dangling - num_cascaded")
    )


def _is_nullable(fk: ForeignKey) -> bool:
    return CATALOG_TABLES[fk.child].schema[fk.column].nullable


def _flag_broken_references(
    df: DataFrame, table: str, invalid_ids: DataFrame
) -> DataFrame:
    """Add ``reason`` and ``broken_column``. Direct violations take precedence over cascades."""
    columns, violation_cols = df.columns, []
    for fk_index, fk in enumerate(FOREIGN_KEYS):
        if fk.child == table:
            direct_reason = NULLED if _is_nullable(fk) else DANGLING
            reason = f"if(is_cascade, '{CASCADED}', '{direct_reason}') AS reason"
            violation_cols.append(f"fault_{fk_index}")
            invalid_refs = invalid_ids.filter(col("key_no") == fk_index).selectExpr(
                f"id AS {fk.column}",
                f"struct(is_cascade, {reason}, '{fk.column}' AS broken_column) AS {violation_cols[-1]}",
            )
            df = skew_join(df, invalid_refs, fk.column, "left")
    flagged = df.withColumn("fault", array_min(array(*violation_cols)))
    return flagged.select(*columns, "fault.reason", "fault.broken_column")
