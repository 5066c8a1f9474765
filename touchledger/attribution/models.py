"""Attribution models and the five measures they allocate.

A conversion's *candidates* are the visits by its account's users up to the conversion time.
A single-touch model selects one of them. A multi-touch model splits the credit among the *eligible*
ones: each user's significant candidates, or all of that user's candidates if none is significant.
"""

from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, greatest, lit

from touchledger.functions.dates import days_between, sql_literal
from touchledger.settings import Settings

# Maps each measure to the outcome it counts and the SQL value that one conversion contributes.
MEASURES = {
    "approved_count": ("approved", "1D"),
    "approved_sum": ("approved", "amount"),
    "failed_count": ("failed", "1D"),
    "failed_sum": ("failed", "amount"),
    "registrations": ("registered", "1D"),
}

SINGLE_TOUCH_NAMES = ("last_click", "first_touch", "lsig_touch")
MODEL_NAMES = (*SINGLE_TOUCH_NAMES, "linear", "timedecay")

# Binary exponent range of one weight band. A double's maximum exponent is 1,023, leaving room for sums and amounts.
BAND_BITS = 900


@dataclass(frozen=True, eq=False)
class Model:
    """Base class for attribution models. The ``name`` is used in column names."""

    name: str

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"a model's name may hold only letters, digits and underscores, unlike {self.name!r}"
            )


@dataclass(frozen=True, eq=False)
class SingleTouch(Model):
    """Assign all credit to the candidate with the highest ``prefer`` values, breaking ties by latest visit.

    Nulls rank lowest, and ``least`` reverses the entire ordering. The expressions can reference visit columns.
    """

    prefer: tuple[Column | str, ...] = ()
    least: bool = False


@dataclass(frozen=True, eq=False)
class MultiTouch(Model):
    """Split credit among eligible visits in proportion to ``weight``, a positive expression over visit columns.

    Weights that span more than the range of a double are split into ``bands``: each increment of a visit's
    zero-based ``band`` multiplies its weight by ``2 ** BAND_BITS``.
    """

    weight: Column | str
    band: Column | str = "0"
    bands: int = 1


LAST_CLICK = SingleTouch("last_click")
FIRST_TOUCH = SingleTouch("first_touch", least=True)
LAST_SIGNIFICANT = SingleTouch("lsig_touch", prefer=("is_significant",))
LINEAR = MultiTouch("linear", "1D")


def make_time_decay_model(settings: Settings) -> MultiTouch:
    """Build a time-decay model in which a visit's weight halves with each half-life before the conversion.

    The conversion time scales all its weights equally and cancels out of the shares. Time is therefore
    measured from the start of the reporting window, giving each visit a single weight for all conversions.
    """
    start = sql_literal(datetime.combine(settings.report_start, time.min))
    half_lives = days_between(start, "visit_ts") / settings.half_life_days
    num_bands = (
        int((settings.run_day - settings.report_start).days / settings.half_life_days)
        // BAND_BITS
        + 1
    )
    band = greatest(F.least(floor(half_lives / BAND_BITS), lit(num_bands - 1)), lit(0))
    return MultiTouch(
        "timedecay", F.pow(2.0, half_lives - band * BAND_BITS), band, max(num_bands, 1)
    )


def get_standard_model(name: str, settings: Settings) -> Model:
    """Return one of the five built-in models by name."""
    if name not in MODEL_NAMES:
        raise ValueError(
            f"unknown model {name!r}; choose from {', '.join(MODEL_NAMES)}"
        )
    static_models = {
        model.name: model
        for model in (LAST_CLICK, FIRST_TOUCH, LAST_SIGNIFICANT, LINEAR)
    }
    return static_models.get(name) or make_time_decay_model(settings)


def measure_value_sql(measure: str) -> str:
    """Return the SQL expression for a conversion's full contribution to ``measure``."""
    outcome, value = MEASURES[measure]
    return f"IF(outcome = '{outcome}', {value}, 0D)"


def credit_aggregates() -> list[Column]:
    """Return aggregate expressions for the five measures over rows with ``outcome``, ``amount`` and ``share``."""
    return [
        expr(f"sum({measure_value_sql(measure)} * share) AS {measure}")
        for measure in MEASURES
    ]
