"""Find dangling ids and unreferenced rows, since the catalog does not enforce foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, count_if, expr
from pyspark.sql.types import StructField, StructType

from ritornel.catalog import Catalog
from ritornel.operators.frames import constant_rows, union_all
from ritornel.operators.joins import skew_join
from ritornel.schemas import CATALOG_TABLES, FOREIGN_KEYS, TEXT, ForeignKey

_FOREIGN_KEY_ID_COLUMNS = ["child_table", "column_name"]


def _child_and_parent_key_values(catalog: Catalog, key: ForeignKey) -> DataFrame:
    """Union a foreign key's values from its child and parent tables."""
    key_exprs = [f"{FOREIGN_KEYS.index(key)} AS key_no", f"{key.column} AS id"]
    child_keys = catalog.table(key.child).selectExpr(*key_exprs, "true AS is_child")
    return child_keys.union(
        catalog.table(key.parent).selectExpr(*key_exprs, "false AS is_child")
    )


def key_findings(catalog: Catalog) -> DataFrame:
    """Return counts per foreign key and ``missing_id``, with all other values grouped under null.

    All keys are checked by counting child and parent values in one aggregation, without joins.
    """
    return (
        union_all(_child_and_parent_key_values(catalog, key) for key in FOREIGN_KEYS)
        .groupBy("key_no", "id")
        .agg(
            count_if("is_child").alias("children"),
            bool_and("is_child").alias("orphaned"),
        )
        .groupBy("key_no", expr("if(orphaned, id, NULL)").alias("missing_id"))
        .agg(
            F.sum("children").alias("num_rows"),
            expr("sum(if(id IS NULL, children, 0))").alias("num_null"),
            expr("count_if(children = 0)").alias("num_unused_parents"),
        )
    )


def audit_summary(findings: DataFrame) -> DataFrame:
    """Summarize ``key_findings`` per foreign key, reporting zeros where there are no violations."""
    key_names = constant_rows(
        findings.sparkSession,
        [(key.child, key.column, index) for index, key in enumerate(FOREIGN_KEYS)],
        StructType([StructField(name, TEXT) for name in _FOREIGN_KEY_ID_COLUMNS]).add(
            "key_no", "integer"
        ),
    )
    counts = findings.groupBy("key_no").agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum("num_null").alias("num_null"),
        expr("sum(nvl2(missing_id, num_rows, 0))").alias("num_dangling"),
        count("missing_id").alias("num_missing_ids"),
        F.sum("num_unused_parents").alias("num_unused_parents"),
    )
    return key_names.join(counts, "key_no", "left").drop("key_no").fillna(0)


def dangling_rows(catalog: Catalog, findings: DataFrame) -> DataFrame:
    """Return each row with a dangling id in ``key_findings`` as JSON, with the key it violates."""

    def find_violations(index: int, key: ForeignKey) -> DataFrame:
        missing_ids = findings.filter(f"key_no = {index}").selectExpr(
            f"missing_id AS {key.column}"
        )
        return skew_join(
            catalog.table(key.child), missing_ids, key.column, "semi"
        ).selectExpr(
            f"'{key.child}' AS child_table",
            f"'{key.column}' AS column_name",
            f"{key.column} AS missing_id",
            f"to_json(struct({', '.join(CATALOG_TABLES[key.child].columns)})) AS child_row",
        )

    return union_all(
        find_violations(index, key) for index, key in enumerate(FOREIGN_KEYS)
    )
