"""Compute attribution credit for any number of models, at a cost linear in visits plus conversions.

A forward pass over each journey gives every conversion its best preceding candidate and the total weight
of its eligible visits. A visit's multi-touch credit is its own weight times the sum of value per unit weight
over the conversions it is eligible for. A backward pass computes that sum.

For example, under the linear model, where every visit has weight 1::

    event       forward: running weight   value per weight   backward: credit
    visit A     1                                            50 + 10 = 60
    visit B     2                                            50 + 10 = 60
    pays 100    2                         100 / 2 = 50
    visit C     3                                            10
    pays 30     3                         30 / 3 = 10

Significant and fallback visits are aggregated separately, as two *pools*. When a fallback visit becomes
ineligible, a reversal event with ``sign`` -1 cancels its weight and credit from that point on.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from touchledger.attribution.conversions import CONVERSION_KEY
from touchledger.attribution.journeys import Journeys
from touchledger.attribution.models import (
    BAND_BITS,
    MEASURES,
    Model,
    MultiTouch,
    SingleTouch,
    measure_value_sql,
)
from touchledger.functions.expressions import as_column, stack
from touchledger.operators.joins import lookup
from touchledger.operators.maintenance import union_all
from touchledger.sources.scratch import stage

LEDGER_COLUMNS = (
    "model",
    *CONVERSION_KEY,
    "visit_id",
    "conversion_ts",
    "visit_ts",
    "outcome",
    "amount",
    "share",
)

_POOLS = ("significant", "fallback")
_OUTCOMES = ("approved", "failed", "registered")


def get_credit_columns(model: str) -> list[str]:
    """Return the names of a model's five measure columns in the wide, one-row-per-visit format."""
    return [f"{measure}_{model}" for measure in MEASURES]


def unpivot_model_credits(credits_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot the credit columns into one row per model, dropping rows with no credit."""
    keys = [
        name
        for name in credits_df.columns
        if not any(name in get_credit_columns(model) for model in models)
    ]
    per_model = {
        model: [f"double({name})" for name in get_credit_columns(model)]
        for model in models
    }
    unpivoted = credits_df.select(*keys, stack(per_model, "model", *MEASURES))
    return unpivoted.filter("approved_count + failed_count + registrations > 0").select(
        "model", *keys, *MEASURES
    )


class Attribution:
    """Apply a set of attribution models to the same visits and conversions. See ``Journeys`` for the inputs.

    Args:
        carry: Visit columns to pass through to ``choices`` and to group by in ``shares``.
    """

    def __init__(
        self,
        visits: DataFrame,
        conversions: DataFrame,
        members: DataFrame,
        models: Sequence[Model],
        carry: Sequence[str] = (),
    ):
        self._single = [model for model in models if isinstance(model, SingleTouch)]
        self._multi = [model for model in models if isinstance(model, MultiTouch)]
        self._carry = list(carry)
        weights = {
            f"weight_{model.name}": as_column(model.weight).cast("double")
            for model in self._multi
        }
        weights |= {
            f"band_{model.name}": as_column(model.band).cast("int")
            for model in self._multi
        }
        self._journeys = Journeys(
            visits.withColumns(weights),
            conversions,
            members,
            eligibility=bool(self._multi),
        )
        self._reached = self._forward_pass()

    def choices(self) -> DataFrame:
        """Return the selected visit for each single-touch ``model`` and credited conversion."""
        conversion_cols = self._journeys.conversion_columns
        per_model = stack(
            {
                model.name: [f"{_best_column_name(model)}.visit"]
                for model in self._single
            },
            "model",
            "visit",
        )
        aggregates = (
            (F.min if model.least else F.max)(_best_column_name(model)).alias(
                _best_column_name(model)
            )
            for model in self._single
        )
        best_visits = self._reached.groupBy(*conversion_cols).agg(*aggregates)
        unpivoted = best_visits.select(*conversion_cols, per_model).filter(
            "visit IS NOT NULL"
        )
        return unpivoted.select(*conversion_cols, "model", "visit.*")

    def by_visit(self, timed: bool = False) -> DataFrame:
        """Return one row per credited visit with each model's credit columns, null if that model does not credit it.

        Args:
            timed: Whether to include ``visit_ts`` in addition to ``visit_id``.
        """
        visit_cols = ["visit_id", "visit_ts"] if timed else ["visit_id"]
        dfs = [self._backward_pass(visit_cols)] if self._multi else []
        if self._single:
            measure_exprs = (
                f"{measure_value_sql(measure)} AS {measure}" for measure in MEASURES
            )
            dfs.append(self.choices().selectExpr(*visit_cols, "model", *measure_exprs))
        totals = (
            _aggregate_credit(measure, model)
            for model in (*self._single, *self._multi)
            for measure in MEASURES
        )
        return union_all(dfs).groupBy(*visit_cols).agg(*totals)

    def by_model_and_visit(self) -> DataFrame:
        """Return the five measures in long format, with one row per ``model`` and credited visit."""
        return unpivot_model_credits(
            self.by_visit(), [model.name for model in (*self._single, *self._multi)]
        )

    def ledger(self) -> DataFrame:
        """Return the ``share`` per model, conversion and visit. Multi-touch models emit one row per eligible visit."""
        dfs = [self.choices().selectExpr("*", "1D AS share")] if self._single else []
        if self._multi:
            names = [model.name for model in self._multi]
            conversions = self._goals().select(
                "journey",
                *self._journeys.conversion_columns,
                *(f"total_{n}" for n in names),
            )
            shares = {
                name: [f"try_divide(weight_{name}, total_{name}[band_{name}])"]
                for name in names
            }
            dfs.append(
                self._journeys.eligible_pairs(conversions).select(
                    "*", stack(shares, "model", "share")
                )
            )
        return union_all(df.select(*LEDGER_COLUMNS) for df in dfs)

    def shares(self) -> DataFrame:
        """Return the ledger's total ``share`` by ``model``, conversion and the ``carry`` columns, such as channel.

        To avoid joining conversions to visits, each conversion is replicated per distinct ``carry`` value on its
        journey and reads that group's weight from a running total. Use only with low-cardinality columns.
        """
        conversion_cols = self._journeys.conversion_columns
        dfs = []
        if self._single:
            dfs.append(self.choices().selectExpr("*", "1D AS share"))
        if self._multi:
            visit_events = self._journeys.events.filter("pool IS NOT NULL")
            group_cols = ["pool", *self._carry]
            conversions = lookup(
                self._goals(),
                visit_events.select("journey", *group_cols).distinct(),
                ["journey"],
                how="inner",
            )
            sums, shares = {"eligible": "sign"}, {}
            for name, bands in (
                (model.name, range(model.bands)) for model in self._multi
            ):
                sums |= {
                    f"own_{name}_{band}": f"IF(band_{name} = {band}, sign * weight_{name}, 0D)"
                    for band in bands
                }
                terms = (
                    f"coalesce(try_divide(own_{name}_{band}, total_{name}[{band}]), 0D)"
                    for band in bands
                )
                shares[name] = [" + ".join(terms)]
            running_totals = self._journeys.timeline.running(
                union_all([visit_events, conversions]), sums=sums, apart_by=group_cols
            )
            dfs.append(
                running_totals.filter("sign IS NULL AND eligible > 0").select(
                    "*", stack(shares, "model", "share")
                )
            )
        keys = ["model", *conversion_cols, *self._carry]
        return (
            union_all(df.select(*keys, "share") for df in dfs)
            .groupBy(keys)
            .agg(F.sum("share").alias("share"))
        )

    def _forward_pass(self) -> DataFrame:
        """Return one row per conversion and journey, with its best visits and total eligible weight on that journey."""
        maxima = {
            _best_column_name(model): self._rank(model)
            for model in self._single
            if not model.least
        }
        minima = {
            _best_column_name(model): self._rank(model)
            for model in self._single
            if model.least
        }
        if not self._multi:
            return self._journeys.so_far(maxima=maxima, minima=minima)

        # For each pool, track the running count of eligible visits and their weight per model and band.
        sums = {pool: f"IF(pool = '{pool}', sign, 0)" for pool in _POOLS}
        weights = []
        for name, band in (
            (model.name, band) for model in self._multi for band in range(model.bands)
        ):
            signed_weight = f"IF(band_{name} = {band}, sign * weight_{name}, 0D)"
            sums |= {
                f"{pool}_{name}_{band}": f"IF(pool = '{pool}', {signed_weight}, 0D)"
                for pool in _POOLS
            }
            journey_weight = " + ".join(
                f"IF({pool} > 0, {pool}_{name}_{band}, 0D)" for pool in _POOLS
            )
            weights.append(f"{journey_weight} AS reached_{name}_{band}")
        attributable = self._journeys.so_far(sums, maxima, minima).filter(
            "significant + fallback > 0"
        )
        output_cols = (
            "journey",
            "at",
            "turn",
            *self._journeys.conversion_columns,
            *_POOLS,
            *maxima,
            *minima,
        )
        return stage(attributable.selectExpr(*output_cols, *weights))

    def _goals(self) -> DataFrame:
        """Add ``total_<model>`` to the forward pass: the conversion's weight across journeys, scaled to each band."""
        totals = self._reached.groupBy(*CONVERSION_KEY).agg(
            *map(_total_weight, self._multi)
        )
        return lookup(self._reached, totals, CONVERSION_KEY)

    def _rank(self, model: SingleTouch) -> Column:
        sort_keys = (
            as_column(expr).alias(f"preference_{i}")
            for i, expr in enumerate(model.prefer)
        )
        visit = struct("visit_ts", "visit_id", *self._carry).alias("visit")
        return when(F.expr("sign = 1"), struct(*sort_keys, visit))

    def _backward_pass(self, visit_cols: Sequence[str]) -> DataFrame:
        """Return each visit event's signed credit and outcome counts over all later conversions in its pool."""
        sums = {outcome: f"CAST(outcome = '{outcome}' AS INT)" for outcome in _OUTCOMES}
        credit_exprs = [f"sign * {outcome} AS {outcome}" for outcome in _OUTCOMES]
        for model, measure in product(self._multi, MEASURES):
            name, bands, value_sql = (
                model.name,
                range(model.bands),
                measure_value_sql(measure),
            )
            per_band = {
                f"{measure}_{name}_{band}": f"try_divide({value_sql}, total_{name}[{band}])"
                for band in bands
            }
            sums |= per_band
            credit_exprs.append(
                f"sign * weight_{name} * array({', '.join(per_band)})[band_{name}] AS {measure}_{name}"
            )

        pools = stack({pool: [pool] for pool in _POOLS}, "pool", "pool_size")
        conversions = self._goals().select("*", pools).filter("pool_size > 0")
        events = union_all(
            [self._journeys.events.filter("pool IS NOT NULL"), conversions]
        )
        running_totals = self._journeys.timeline.running(
            events, sums=sums, apart_by=["pool"], backwards=True
        )
        return running_totals.filter(
            "sign IS NOT NULL AND approved IS NOT NULL"
        ).selectExpr(*visit_cols, *credit_exprs)


def _best_column_name(model: SingleTouch) -> str:
    return f"best_{model.name}"


def _total_weight(model: MultiTouch) -> Column:
    """Aggregate a conversion's total weight into an array, with one element scaled to each band.

    A weight two bands higher overflows the total to infinity, giving a share of 0. A weight two bands lower
    is lost to rounding.
    """
    sums = [
        f"greatest(sum(reached_{model.name}_{band}), 0D)" for band in range(model.bands)
    ]

    def scaled_total_sql(target_band: int) -> str:
        terms = list(enumerate(sums))[max(target_band - 1, 0) :]
        return " + ".join(
            f"IF({term} > 0, {term} * pow(2, {BAND_BITS * (band - target_band)}), 0D)"
            for band, term in terms
        )

    return F.expr(
        f"array({', '.join(map(scaled_total_sql, range(model.bands)))}) AS total_{model.name}"
    )


def _aggregate_credit(measure: str, model: Model) -> Column:
    """Build the aggregate for one credit column over a visit's rows from ``choices`` and the backward pass."""
    outcome, value = MEASURES[measure]
    if isinstance(model, SingleTouch):
        total = f"{'double' if value == 'amount' else 'bigint'}(sum(IF(model = '{model.name}', {measure}, NULL)))"
    else:
        # Detect zero credit from the exact conversion counts, since reversals can leave floating-point error.
        total = f"""CASE
            WHEN sum({outcome}) > 0 THEN sum({measure}_{model.name})
            WHEN sum({" + ".join(_OUTCOMES)}) > 0 THEN 0D
        END"""
    return F.expr(f"{total} AS {measure}_{model.name}")
