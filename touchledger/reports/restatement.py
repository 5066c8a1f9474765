"""Break down revenue changes between two mart rebuilds by cause.

Any rebuild can restate history: payments are added, updated or deleted, a late sign-in links a payer to visits, and
late-arriving visits shift credit between channels. Each attributed payment is assigned exactly one cause,
so a channel's rows sum to its old and new revenue.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from touchledger.attribution.conversions import before_day
from touchledger.attribution.credits import Attribution
from touchledger.attribution.models import MODEL_NAMES, get_standard_model
from touchledger.operators.accounts import flag_payments
from touchledger.plans.tables import Tables
from touchledger.session import run_concurrently
from touchledger.sources.scratch import stage_all

_CHANGE_CAUSE_SQL = """CASE
    WHEN old_payment IS NULL THEN 'new'
    WHEN new_payment IS NULL THEN 'vanished'
    WHEN NOT old_payment <=> new_payment THEN 'changed'
    WHEN old_credits IS NULL THEN 'linked'
    WHEN new_credits IS NULL THEN 'unlinked'
    ELSE 'kept'
END AS cause"""


def compute_revenue_changes(previous: Tables, current: Tables) -> DataFrame:
    """Compute ``payments``, ``old_revenue`` and ``new_revenue`` by ``model``, ``source`` and ``cause``.

    The first matching cause applies: 'new' or 'vanished' if the payment exists in only one run; 'changed' if its
    outcome, amount, account or timestamp differs; 'linked' or 'unlinked' if it has visits only in the current or only in
    the previous run; otherwise 'kept'. Differences under 'kept' are only revenue reattributed between channels.
    """
    old_payments, new_payments = run_concurrently(
        current.spark,
        [
            partial(_get_attributed_payments, previous, "old"),
            partial(_get_attributed_payments, current, "new"),
        ],
    )
    credits_expr = (
        "concat(coalesce(old_credits, array()), coalesce(new_credits, array()))"
    )
    credits = old_payments.join(new_payments, "payment_id", "full").selectExpr(
        "payment_id", _CHANGE_CAUSE_SQL, f"inline({credits_expr})"
    )
    revenue_exprs = (
        expr(f"sum(IF(run = '{run}', revenue, 0D)) AS {run}_revenue")
        for run in ("old", "new")
    )
    return credits.groupBy("model", "source", "cause").agg(
        count_distinct("payment_id").alias("payments"), *revenue_exprs
    )


def _get_attributed_payments(tables: Tables, run: str) -> DataFrame:
    """Return one row per payment in a run, with any revenue attributed to each channel under each model."""
    settings = tables.settings
    flagged_payments = flag_payments(tables.payments, settings.retry_window).filter(
        before_day("created_local", settings.run_day)
    )
    visits, conversions, members = tables.attribution_inputs(
        "is_significant", "last_source"
    )
    models = [get_standard_model(name, settings) for name in MODEL_NAMES]
    inputs = stage_all(visits, conversions.filter("outcome = 'approved'"), members)
    shares = Attribution(*inputs, models, carry=["last_source"]).shares()
    credit_expr = f"struct('{run}' AS run, model, last_source AS source, share * amount AS revenue)"
    credits = shares.groupBy(expr("conversion_id AS payment_id")).agg(
        expr(f"collect_list({credit_expr}) {run}_credits")
    )
    payment_expr = (
        f"struct(outcome, amount, account_id, created_local) AS {run}_payment"
    )
    return flagged_payments.selectExpr("payment_id", payment_expr).join(
        credits, "payment_id", "left"
    )
