"""Named stages for SQL users, and segment models as SQL text.

``register_stages`` exposes the valuation's intermediate tables as temporary views, so
analysts can query any stage with SQL; only the profiles are copied, all else is a lazy plan.
``model_to_sql`` renders a segment model as a ``CASE`` query over a named view, the form in
which models can be reviewed and shipped as files; ``score_with_sql_file`` applies such a
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custvalue.defaults import AS_OF, DISCOUNT
from custvalue.operators.lines import valid_lines
from custvalue.operators.profile import customer_profile
from custvalue.operators.segments import SegmentModel, assign_segments
from custvalue.operators.value import value_profiles
from custvalue.plans.sinks import quote_ident
from custvalue.plans.workspace import materialize

STAGE_VIEWS = ("purchase_lines", "valid_lines", "customer_profiles", "valued_customers",
               "scored_customers")


def register_stages(
    lines: DataFrame, model: SegmentModel, prefix: str = "", as_of=AS_OF, discount=DISCOUNT
) -> dict[str, str]:
    """Register every stage as a temporary view; returns stage -> view name.

    The profiles are written once, and later stages read them from there.
    """
    profile = materialize(customer_profile(lines, as_of))
    valued = value_profiles(profile, discount)
    stages = {
        "purchase_lines": lines,
        "valid_lines": valid_lines(lines),
        "customer_profiles": profile,
        "valued_customers": valued,
        "scored_customers": assign_segments(valued, model),
    }
    names = {}
    for stage, df in stages.items():
        names[stage] = f"{prefix}{stage}"
        df.createOrReplaceTempView(names[stage])
    return names


def query_stage(spark: SparkSession, sql: str) -> DataFrame:
    """Run user SQL against the registered stage views."""
    return spark.sql(sql)


_FEATURE_SQL = {
    "frequency": "frequency",
    "recency_dt": "recency_dt",
    "clv_sql": "CLV_SQL",
    "avg_revenue": "avg_revenue",
    "first_year": "year(dt_first_Invoice)",
    "first_month": "month(dt_first_Invoice)",
    "first_day": "dayofmonth(dt_first_Invoice)",
    "first_doy": "dayofyear(dt_first_Invoice)",
    "last_month": "month(dt_last_Invoice)",
    "last_doy": "dayofyear(dt_last_Invoice)",
}


def _num(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def model_to_sql(model: SegmentModel, view: str, label: str = "kc_monetary_value") -> str:
    """A query over ``view`` that adds the model's segment as column ``label``."""
    whens = []
    for rule in model.rules:
        conds = []
        for c in rule.conditions:
            if c.feature is None:
                continue
            x = _FEATURE_SQL.get(c.feature)
            if x is None:
                conds.append("TRUE" if c.accepts_null else "FALSE")
                continue
            parts = []
            for iv in c.intervals:
                tests = []
                if iv.lower is not None:
                    tests.append(f"{x} {'>=' if iv.lower_closed else '>'} {_num(iv.lower)}")
                if iv.upper is not None:
                    tests.append(f"{x} {'<=' if iv.upper_closed else '<'} {_num(iv.upper)}")
                parts.append("(" + (" AND ".join(tests) or f"{x} IS NOT NULL") + ")")
            test = f"coalesce({' OR '.join(parts) or 'FALSE'}, FALSE)"
            if c.accepts_null:
                test = f"({test} OR {x} IS NULL)"
            conds.append(test)
        whens.append(f"    WHEN {' AND '.join(conds) or 'TRUE'} THEN {rule.segment}")
    return (
        f"-- Segment model {model.model_id}: the first rule that holds gives the segment.\n"
        f"SELECT v.*,\n  CAST(CASE\n" + "\n".join(whens) + f"\n  END AS INT) AS {label}\n"
        f"FROM {quote_ident(view)} AS v\n"
    )


def export_model_sql(
    spark: SparkSession, model: SegmentModel, path: str, view: str = "valued_customers"
) -> str:
    """Write the model as a SQL file (one text file in folder ``path``); returns ``path``."""
    spark.createDataFrame([(model_to_sql(model, view),)], "value STRING").coalesce(1).write.mode(
        "overwrite"
    ).text(path)
    return path


def score_with_sql_file(
    spark: SparkSession, valued: DataFrame, path: str, view: str = "valued_customers"
) -> DataFrame:
    """Score ``valued`` with a model kept as a SQL file that selects from ``view``.

    The file is read whole (comments and line breaks intact) and run as one statement.
    """
    text = spark.read.text(path, wholetext=True).first()[0]
    valued.createOrReplaceTempView(view)
    return spark.sql(text)
