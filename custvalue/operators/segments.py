"""Segment models: ordered rules held as data, compiled into one ``CASE`` expression.

A model is a list of rules in evaluation order.  A rule holds when all its conditions hold;
a condition holds when the feature lies in any of its intervals, or is NULL and the
condition accepts NULL.  The first rule that holds gives the segment.

Models are small configuration tables (a few dozen rows each).  They are read once on the
driver, behind an explicit row limit, and compiled into Column expressions, so scoring is a
narrow projection: no join, no shuffle and no Python on the customer rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.defaults import PRESET_MODEL_ID
from custvalue.functions.calendar import calendar_features
from custvalue.functions.intervals import Interval, first_match, in_ranges, in_values, or_missing

# Features a rule may test, computed per valued customer.
FEATURES = (
    "frequency",
    "recency_dt",
    "clv_sql",
    "avg_revenue",
    "first_year",
    "first_month",
    "first_doy",
    "first_day",
    "last_month",
    "last_doy",
)

# Largest model table compiled on the driver; bigger tables are rejected, not truncated.
MAX_RULE_ROWS = 10_000

# The shipped eleven-segment model, one row per interval of one condition:
# (rule_order, segment, feature, lower_bound, lower_closed, upper_bound, upper_closed,
#  accepts_null).  Rule 11 is the catch-all.
PRESET_2011_ROWS = (
    (1, 9, "frequency", 10.0, False, 114.0, True, False),
    (2, 1, "first_year", 2010.0, True, 2010.0, True, True),
    (2, 1, "frequency", 1.0, True, 6.0, True, True),
    (2, 1, "last_doy", 4.0, True, 340.0, True, True),
    (3, 3, "frequency", 7.0, True, 13.0, True, False),
    (4, 10, "recency_dt", 0.0, True, 4.0, True, False),
    (5, 6, "clv_sql", 902.45, False, 7497.29, True, False),
    (6, 2, "clv_sql", 385.02, False, 902.45, True, False),
    (6, 2, "frequency", 1.0, True, 6.0, True, True),
    (7, 8, "clv_sql", -23.86, True, 270.6, True, True),
    (7, 8, "clv_sql", 287.97, False, 307.51, True, True),
    (7, 8, "first_day", 8.0, True, 8.0, True, True),
    (7, 8, "first_day", 10.0, True, 16.0, True, True),
    (7, 8, "first_day", 19.0, True, 31.0, True, True),
    (7, 8, "first_doy", 13.0, False, 67.0, True, False),
    (7, 8, "first_doy", 97.0, False, 161.0, True, False),
    (7, 8, "first_doy", 331.0, False, 337.0, True, False),
    (7, 8, "last_month", 2.0, True, 2.0, True, True),
    (7, 8, "last_month", 5.0, True, 9.0, True, True),
    (7, 8, "last_month", 11.0, True, 11.0, True, True),
    (7, 8, "recency_dt", 10.0, True, 12.0, True, True),
    (7, 8, "recency_dt", 64.0, False, 325.0, True, True),
    (8, 7, "avg_revenue", 1.0, True, 21.87, True, False),
    (8, 7, "first_day", 9.0, True, 16.0, True, True),
    (8, 7, "first_day", 19.0, True, 31.0, True, True),
    (8, 7, "frequency", 1.0, True, 2.0, True, False),
    (8, 7, "last_month", 3.0, True, 9.0, True, False),
    (9, 5, "frequency", 1.0, True, 6.0, True, True),
    (9, 5, "last_doy", 308.0, False, 357.0, True, False),
    (9, 5, "recency_dt", 3.0, True, 25.0, True, False),
    (9, 5, "recency_dt", 31.0, False, 36.0, True, False),
    (9, 5, "recency_dt", 325.0, False, 374.0, True, False),
    (10, 4, "clv_sql", -23.86, True, 385.02, True, True),
    (10, 4, "first_year", 2011.0, True, 2011.0, True, False),
    (10, 4, "last_doy", 4.0, True, 319.0, True, True),
    (11, 11, None, None, None, None, None, False),
)


@dataclass(frozen=True)
class Condition:
    feature: str | None
    intervals: tuple[Interval, ...]
    accepts_null: bool

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Never NULL.  A condition without a feature always holds; a feature the model
        cannot compute counts as NULL."""
        if self.feature is None:
            return F.lit(True)
        x = features.get(self.feature)
        if x is None:
            return F.lit(bool(self.accepts_null))
        points = [i.lower for i in self.intervals if i.is_value]
        ranges = [i for i in self.intervals if not i.is_value]
        test = in_ranges(x, ranges) | in_values(x, points, tol=0.0)
        return or_missing(test, x) if self.accepts_null else test


@dataclass(frozen=True)
class Rule:
    order: int
    segment: int
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Column]) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.holds(features)
        return out


@dataclass(frozen=True)
class SegmentModel:
    model_id: str
    rules: tuple[Rule, ...]

    def label(self, features: Mapping[str, Column]) -> Column:
        """Segment of the first rule that holds (NULL if none does)."""
        return first_match([(r.holds(features), r.segment) for r in self.rules], None)

    @staticmethod
    def from_rows(model_id: str, rows: Iterable[Sequence]) -> SegmentModel:
        """Build a model from rows shaped like the rule table (without ``model_id``).

        Tolerates imperfect tables: a NULL closed flag next to a bound counts as open, a
        condition whose rows disagree on ``accepts_null`` accepts NULL if any row does, and
        a rule listed with two segments takes the smaller one.  ``validate_segment_rules``
        reports all of these.
        """
        by_rule: dict[int, list] = defaultdict(list)
        for r in rows:
            by_rule[int(r[0])].append(r)
        rules = []
        for order in sorted(by_rule):
            rule_rows = by_rule[order]
            segment = min(int(r[1]) for r in rule_rows)
            by_feature: dict[str | None, list] = defaultdict(list)
            for r in rule_rows:
                by_feature[r[2]].append(r)
            conditions = []
            for feature, frows in sorted(by_feature.items(), key=lambda kv: (kv[0] is None, kv[0] or "")):
                intervals = tuple(
                    Interval(
                        lower=r[3],
                        lower_closed=bool(r[4]) if r[4] is not None else False,
                        upper=r[5],
                        upper_closed=bool(r[6]) if r[6] is not None else False,
                    )
                    for r in frows
                )
                accepts = any(bool(r[7]) for r in frows)
                conditions.append(Condition(feature, intervals, accepts))
            rules.append(Rule(order, segment, tuple(conditions)))
        return SegmentModel(model_id, tuple(rules))


def preset_model() -> SegmentModel:
    """The shipped eleven-segment model."""
    return SegmentModel.from_rows(PRESET_MODEL_ID, PRESET_2011_ROWS)


_RULE_FIELDS = (
    "rule_order",
    "segment",
    "feature",
    "lower_bound",
    "lower_closed",
    "upper_bound",
    "upper_closed",
    "accepts_null",
)


def load_models(rules: DataFrame, max_rows: int = MAX_RULE_ROWS) -> dict[str, SegmentModel]:
    """Read every model of a rule table (bounded by ``max_rows``) and compile it."""
    rows = rules.select("model_id", *_RULE_FIELDS).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"segment rule table has more than {max_rows} rows; models are compiled into "
            "expressions and must stay small"
        )
    grouped: dict[str, list] = defaultdict(list)
    for r in rows:
        if r["model_id"] is not None and r["rule_order"] is not None and r["segment"] is not None:
            grouped[r["model_id"]].append(tuple(r[f] for f in _RULE_FIELDS))
    return {mid: SegmentModel.from_rows(mid, grouped[mid]) for mid in sorted(grouped)}


def load_model(rules: DataFrame, model_id: str = PRESET_MODEL_ID) -> SegmentModel:
    """One model of a rule table; only that model's rows are read."""
    models = load_models(rules.where(F.col("model_id") == F.lit(model_id)))
    if model_id not in models:
        raise ValueError(f"segment model {model_id!r} not found")
    return models[model_id]


def feature_columns() -> dict[str, Column]:
    """Rule features of a valued-customer row, by name."""
    feats = {
        "frequency": F.col("frequency"),
        "recency_dt": F.col("recency_dt"),
        "clv_sql": F.col("CLV_SQL"),
        "avg_revenue": F.col("avg_revenue"),
    }
    feats.update(calendar_features("dt_first_Invoice", "dt_last_Invoice"))
    return feats


def segment_rule_features(valued: DataFrame, *carry: str) -> DataFrame:
    """The features the segment rules test, one row per valued customer, and the columns ``carry``."""
    feats = feature_columns()
    return valued.select(
        "customer_id",
        feats["frequency"].alias("frequency"),
        feats["recency_dt"].alias("recency_dt"),
        feats["clv_sql"].alias("clv_sql"),
        feats["avg_revenue"].alias("avg_revenue"),
        *[feats[n].alias(n) for n in ("first_year", "first_month", "first_day", "first_doy",
                                       "last_month", "last_doy")],
        *carry,
    )


def assign_segments(valued: DataFrame, model: SegmentModel | None = None) -> DataFrame:
    """Valued customers plus ``kc_monetary_value``, the segment of the first matching rule."""
    model = preset_model() if model is None else model
    return valued.withColumn("kc_monetary_value", model.label(feature_columns()))


def assign_segments_by_model(valued: DataFrame, models: Mapping[str, SegmentModel]) -> DataFrame:
    """One row per customer and model with that model's segment; a narrow projection."""
    feats = feature_columns()
    labels = F.array(
        *[
            F.struct(F.lit(mid).alias("model_id"), m.label(feats).alias("segment"))
            for mid, m in sorted(models.items())
        ]
    )
    return valued.select("customer_id", F.inline(labels))


def segment_rule_trace(valued: DataFrame, model: SegmentModel | None = None) -> DataFrame:
    """Every rule a customer satisfies, with ``decides`` on the first one (its segment)."""
    model = preset_model() if model is None else model
    feats = feature_columns()
    checks = F.array(
        *[
            F.struct(
                F.lit(r.order).alias("rule_order"),
                F.lit(r.segment).alias("segment"),
                r.holds(feats).alias("holds"),
            )
            for r in model.rules
        ]
    )
    held = F.filter(checks, lambda x: x["holds"])
    traced = valued.select(
        "customer_id",
        held.alias("_held"),
        F.array_min(F.transform(held, lambda x: x["rule_order"])).alias("_first"),
    )
    return traced.select("customer_id", "_first", F.inline("_held")).select(
        "customer_id",
        F.col("rule_order").cast("int").alias("rule_order"),
        F.col("segment").cast("int").alias("segment"),
        (F.col("rule_order") == F.col("_first")).alias("decides"),
    )


def validate_segment_rules(rules: DataFrame) -> DataFrame:
    """Per model: number of rules and the sorted list of problems found (empty = valid).

    Problems: ``order_gap`` (orders are not 1..n), ``no_catch_all`` (the last rule is not a
    single featureless row), ``mixed_null_flag`` (a condition disagrees on accepts_null),
    ``empty_interval``, ``flag_mismatch`` (a closed flag set without its bound or the
    reverse), ``segment_conflict`` (a rule with two segments) and ``unknown_feature``.
    """
    lb, ub = F.col("lower_bound"), F.col("upper_bound")
    row_flags = rules.select(
        "model_id",
        "rule_order",
        "segment",
        "feature",
        "accepts_null",
        (lb.isNotNull() & ub.isNotNull() & (
            (lb > ub) | ((lb == ub) & ~(F.coalesce(F.col("lower_closed"), F.lit(False))
                                        & F.coalesce(F.col("upper_closed"), F.lit(False))))
        )).alias("_empty"),
        ((F.col("lower_closed").isNull() != lb.isNull())
         | (F.col("upper_closed").isNull() != ub.isNull())).alias("_flag"),
        (F.col("feature").isNotNull() & ~F.col("feature").isin(*FEATURES)).alias("_unknown"),
    )
    per_condition = row_flags.groupBy("model_id", "rule_order", "feature").agg(
        (F.count_distinct("accepts_null") > 1).alias("_mixed")
    ).groupBy("model_id").agg(F.bool_or("_mixed").alias("_mixed"))
    per_rule = row_flags.groupBy("model_id", "rule_order").agg(
        (F.count_distinct("segment") > 1).alias("_conflict"),
        F.count(F.lit(1)).alias("_rows"),
        F.bool_and(F.col("feature").isNull()).alias("_featureless"),
    )
    last_rule = per_rule.groupBy("model_id").agg(
        F.max_by(F.struct("_rows", "_featureless"), "rule_order").alias("_last"),
        F.bool_or("_conflict").alias("_conflict"),
        F.count(F.lit(1)).alias("rules"),
        F.min("rule_order").alias("_min_order"),
        F.max("rule_order").alias("_max_order"),
    )
    per_model = row_flags.groupBy("model_id").agg(
        F.bool_or("_empty").alias("_empty"),
        F.bool_or("_flag").alias("_flag"),
        F.bool_or("_unknown").alias("_unknown"),
    )
    joined = last_rule.join(per_model, "model_id").join(per_condition, "model_id")
    codes = F.array(
        F.when(
            (F.col("_min_order") != 1) | (F.col("_max_order") != F.col("rules")), F.lit("order_gap")
        ),
        F.when(~((F.col("_last._rows") == 1) & F.col("_last._featureless")), F.lit("no_catch_all")),
        F.when(F.col("_mixed"), F.lit("mixed_null_flag")),
        F.when(F.col("_empty"), F.lit("empty_interval")),
        F.when(F.col("_flag"), F.lit("flag_mismatch")),
        F.when(F.col("_conflict"), F.lit("segment_conflict")),
        F.when(F.col("_unknown"), F.lit("unknown_feature")),
    )
    problems = F.array_sort(F.array_compact(codes))
    return joined.select(
        "model_id",
        F.col("rules").cast("int").alias("rules"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
    )
