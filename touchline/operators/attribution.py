"""Conversions, true failures and the five attribution models.

A touch is an in-window visit of an identity. It qualifies for a conversion
of an account when its identity contains the account and it happened at or
before the conversion. Models:

* last_click, first_touch, last_significant: one touch takes the whole
  conversion (single-touch);
* linear, time_decay: the conversion is split over the eligible touches
  (the significant qualifying touches of an identity if it has any, else all
  of them), weighted 1 or 2^(-age / half-life), normalised per conversion.

Everything is computed from two running scans over the union of touches and
conversions along each identity's timeline (see ``touchline.functions.scan``):
the forward scan gives each conversion its single-touch picks and the sizes
of its eligible sets; the backward scan hands every touch the sum of its
shares of later conversions. The mart therefore never materialises the
touches x conversions pairs. The pairs themselves are only produced on demand
(``eligible_pairs``) by an equi-join with a range residual.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import DEFAULT, Settings
from touchline.functions.parsing import local_time, numeric_id, seconds_between, wall_clock
from touchline.functions.scan import running, time_bucket
from touchline.operators.accounts import money

MODELS = ("last_click", "first_touch", "last_significant", "linear", "time_decay")
SINGLE_TOUCH = ("last_click", "first_touch", "last_significant")
FRACTIONAL = ("linear", "time_decay")
SUFFIX = {"last_click": "", "first_touch": "_first_touch",
          "last_significant": "_last_significant", "linear": "_linear",
          "time_decay": "_time_decay"}
MEASURES = ("payments_approved_count", "payments_approved_sum", "payments_failed_count",
            "payments_failed_sum", "registrations_count")
APPROVED = "approved"
def _zero_money() -> Column:
    return F.lit(0).cast("decimal(18,6)")


def true_failed_payments(payment_docs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Non-approved payments before the cutoff that no approval of the same
    user rescued within the retry window after them.

    The rescue test is an as-of lookup (the user's next approval strictly
    after the attempt), done as a backward running min, so retries of a
    heavy user never form attempt x approval pairs.
    """
    p = payment_docs.where(F.col("created_at").isNotNull()).select(
        "payment_id", F.col("user").alias("account_id"),
        F.coalesce(money("amount"), _zero_money()).alias("amount"),
        local_time("created_at", settings.utc_offset_hours).alias("created_ts"),
        F.coalesce(F.col("status") == F.lit(APPROVED), F.lit(False)).alias("_ok"),
    )
    attempts = p.where(~F.col("_ok") & (F.col("created_ts") < wall_clock(settings.as_of)))
    keyed = p.where(F.col("account_id").isNotNull() & (F.col("_ok") | (
        F.col("created_ts") < wall_clock(settings.as_of))))
    order = [F.col("created_ts").desc(), F.col("_ok").asc(), F.col("payment_id")]
    scanned = running(
        keyed, ["account_id"], order,
        -time_bucket(F.col("created_ts"), settings.journey_bucket_seconds),
        {"next_ok": ("min", F.when(F.col("_ok"), F.col("created_ts")))},
    )
    limit = F.col("created_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                     F.lit(settings.retry_window_seconds))
    rescued = scanned.where(~F.col("_ok") & F.col("next_ok").isNotNull()
                            & (F.col("next_ok") <= limit)).select("payment_id")
    return attempts.join(rescued, "payment_id", "left_anti").select(
        "payment_id", "account_id", "amount", "created_ts")


def conversions(payment_docs: DataFrame, account_docs: DataFrame, failed: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Payments and registrations before the cutoff, one row per conversion."""
    pay = payment_docs.where(F.col("created_at").isNotNull()).select(
        F.lit("payment").alias("conversion_kind"),
        F.col("payment_id").alias("conversion_id"),
        F.col("user").alias("account_id"),
        local_time("created_at", settings.utc_offset_hours).alias("conversion_ts"),
        F.coalesce(money("amount"), _zero_money()).alias("amount"),
        F.coalesce(F.col("status") == F.lit(APPROVED), F.lit(False)).alias("is_approved"),
    )
    flagged = failed.select(F.col("payment_id").alias("conversion_id"),
                            F.lit(True).alias("is_failed"))
    pay = pay.join(flagged, "conversion_id", "left").withColumn(
        "is_failed", F.coalesce("is_failed", F.lit(False)))
    reg = account_docs.where(F.col("created_at").isNotNull()).select(
        F.lit("registration").alias("conversion_kind"),
        F.col("account_id").alias("conversion_id"),
        "account_id",
        local_time("created_at", settings.utc_offset_hours).alias("conversion_ts"),
        _zero_money().alias("amount"),
        F.lit(False).alias("is_approved"),
        F.lit(False).alias("is_failed"),
    )
    both = pay.unionByName(reg)
    return both.where(F.col("conversion_ts") < wall_clock(settings.as_of))


def conversions_by_identity(conv: DataFrame, members: DataFrame) -> DataFrame:
    """Fan each conversion out to every identity that contains its account."""
    return conv.join(members, "account_id").select(
        "conversion_kind", "conversion_id", "account_id", "conversion_ts", "identity",
        "amount", "is_approved", "is_failed")


def _measure_values(kind: Column, amount: Column, approved: Column, failed: Column) -> dict:
    is_pay = kind == F.lit("payment")
    amt = amount.cast("double")
    one = F.lit(1.0)
    zero = F.lit(0.0)
    return {
        "conversions_count": one,
        "payments_approved_count": F.when(is_pay & approved, one).otherwise(zero),
        "payments_approved_sum": F.when(is_pay & approved, amt).otherwise(zero),
        "payments_failed_count": F.when(is_pay & failed, one).otherwise(zero),
        "payments_failed_sum": F.when(is_pay & failed, amt).otherwise(zero),
        "registrations_count": F.when(kind == F.lit("registration"), one).otherwise(zero),
    }


ALL_MEASURES = ("conversions_count", *MEASURES)
_CONV_COLS = ("conversion_kind", "conversion_id", "account_id", "conversion_ts", "amount",
              "is_approved", "is_failed")


class Attribution:
    """All five models over the mart's touches and the conversion fan-outs.

    ``mart``: in-window visits with visit_id, identity (NULL allowed; such
    visits cannot be credited), visit_ts, is_significant and any other
    columns, which are carried into ``credited_mart``. ``fanned``: the rows
    of ``conversions_by_identity``.
    """

    def __init__(self, mart: DataFrame, fanned: DataFrame, settings: Settings = DEFAULT,
                 keep=lambda df: df):
        self.settings = settings
        self._keep = keep
        self.mart = mart
        origin = wall_clock(settings.report_start_ts)
        half_life_s = settings.half_life_days * 86400.0
        # 2^(age from a fixed origin / half-life): a time-decay weight is
        # g(touch) / sum of g over the eligible set, so no pair is needed.
        g = F.pow(F.lit(2.0), seconds_between(origin, F.col("visit_ts")) / F.lit(half_life_s))
        touched = mart.where(F.col("identity").isNotNull())
        extra = [F.col("visit_ts").alias("ts"), F.lit(0).alias("kind"),
                 numeric_id(F.col("visit_id")).alias("vnum"),
                 F.col("is_significant").alias("is_sig"), g.alias("g")]
        self.touches = touched.select("identity", "visit_id", *extra)
        c = fanned.select("identity", F.col("conversion_ts").alias("ts"), F.lit(1).alias("kind"),
                          *_CONV_COLS)
        self.union = self.touches.unionByName(c, allowMissingColumns=True)
        self.bucket = time_bucket(F.col("ts"), settings.journey_bucket_seconds)

    @cached_property
    def conversion_stats(self) -> DataFrame:
        """Per (conversion, identity): single-touch picks and eligible-set sizes."""
        is_touch = F.col("kind") == 0
        sig = is_touch & F.col("is_sig")
        pick = F.struct(F.col("ts").alias("ts"), F.col("vnum"), F.col("visit_id"))
        order = [F.col("ts"), F.col("kind"), F.col("vnum"), F.col("visit_id"),
                 F.col("conversion_kind"), F.col("conversion_id")]
        scanned = running(self.union, ["identity"], order, self.bucket, {
            "last_touch": ("max", F.when(is_touch, pick)),
            "last_sig": ("max", F.when(sig, pick)),
            "first_touch": ("min", F.when(is_touch, pick)),
            "n_all": ("sum", F.when(is_touch, F.lit(1)).otherwise(F.lit(0))),
            "n_sig": ("sum", F.when(sig, F.lit(1)).otherwise(F.lit(0))),
            "p_all": ("sum", F.when(is_touch, F.col("g")).otherwise(F.lit(0.0))),
            "p_sig": ("sum", F.when(sig, F.col("g")).otherwise(F.lit(0.0))),
        })
        conv = scanned.where(F.col("kind") == 1)
        mode_sig = F.col("n_sig") > 0
        conv = conv.select(
            "identity", *_CONV_COLS, "last_touch", "last_sig", "first_touch",
            mode_sig.alias("sig_only"),
            F.when(mode_sig, F.col("n_sig")).otherwise(F.col("n_all")).alias("n"),
            F.when(mode_sig, F.col("p_sig")).otherwise(F.col("p_all")).alias("p"),
        )
        per_conv = Window.partitionBy("conversion_kind", "conversion_id")
        return self._keep(conv.withColumn("n_total", F.sum("n").over(per_conv)).withColumn(
            "p_total", F.sum("p").over(per_conv)))

    def single_touch(self) -> DataFrame:
        """Ledger rows of the three single-touch models (weight 1)."""
        s = self.conversion_stats
        picked = s.groupBy("conversion_kind", "conversion_id").agg(
            *[F.first(c).alias(c) for c in _CONV_COLS[2:]],
            F.max("last_touch").alias("last_click"),
            F.min("first_touch").alias("first_touch"),
            F.coalesce(F.max("last_sig"), F.max("last_touch")).alias("last_significant"),
        )
        stacked = picked.select(
            *_CONV_COLS,
            F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("pick"))
                                for m in SINGLE_TOUCH])).alias("_m"),
        ).where(F.col("_m.pick").isNotNull())
        return stacked.select(
            F.col("_m.model").alias("model"), "conversion_kind", "conversion_id", "account_id",
            "conversion_ts", F.col("_m.pick.visit_id").alias("visit_id"),
            F.col("_m.pick.ts").alias("touch_ts"), F.lit(1.0).alias("weight"), "amount",
            "is_approved", "is_failed",
        )

    def eligible_pairs(self) -> DataFrame:
        """(conversion, eligible touch) pairs with their linear and time-decay weights.

        An equi-join on identity with a time residual; the eligibility rule
        (significant touches only when the identity has one before the
        conversion) is a per-row test thanks to ``sig_only`` from the scan.
        """
        s = self.conversion_stats.where(F.col("n_total") > 0).select(
            F.col("identity").alias("_cid"), *_CONV_COLS, "sig_only", "n_total", "p_total")
        t = self.touches
        cond = ((t.identity == s._cid) & (t.ts <= s.conversion_ts)
                & (t.is_sig | ~s.sig_only))
        pairs = t.join(s, cond)
        return pairs.select(
            "conversion_kind", "conversion_id", "identity", "visit_id",
            F.col("ts").alias("visit_ts"), "conversion_ts", F.col("is_sig").alias("is_significant"),
            "account_id", "amount", "is_approved", "is_failed",
            (F.lit(1.0) / F.col("n_total")).alias("linear_weight"),
            (F.col("g") / F.col("p_total")).alias("time_decay_weight"),
        )

    def fractional(self, model: str) -> DataFrame:
        """Rows of the linear or time-decay model: one per eligible pair."""
        p = self.eligible_pairs()
        w = F.col(f"{model}_weight")
        return p.select("conversion_kind", "conversion_id", "visit_id", w.alias("weight"),
                        "amount", (w * F.col("amount").cast("double")).alias("credited_amount"))

    def ledger(self) -> DataFrame:
        """Long credit ledger of all five models."""
        split = F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"), F.col(f"{m}_weight").alias("weight"))
            for m in FRACTIONAL])).alias("_m")
        fractional = self.eligible_pairs().select("*", split).select(
            "_m.model", "conversion_kind", "conversion_id", "account_id", "conversion_ts",
            "visit_id", F.col("visit_ts").alias("touch_ts"), "_m.weight", "amount",
            "is_approved", "is_failed")
        return self.single_touch().unionByName(fractional)

    def _fractional_touch_credit(self) -> DataFrame:
        """Per touch (visit_id): linear and time-decay measures.

        A touch's share of a conversion is 1/N (linear) or g/P (time decay);
        the sum over the later conversions it is eligible for is a backward
        running sum along the identity's timeline, so no pair is formed.
        """
        s = self.conversion_stats.where(F.col("n_total") > 0)
        vals = _measure_values(F.col("conversion_kind"), F.col("amount"), F.col("is_approved"),
                               F.col("is_failed"))
        conv_rows = s.select(
            "identity", F.col("conversion_ts").alias("ts"), F.lit(1).alias("kind"),
            F.col("conversion_id").alias("_conv_id"), "sig_only",
            *[(v / F.col("n_total")).alias(f"_lin_{m}") for m, v in vals.items()],
            *[(v / F.col("p_total")).alias(f"_td_{m}") for m, v in vals.items()],
        )
        u = self.touches.unionByName(conv_rows, allowMissingColumns=True)
        is_conv = F.col("kind") == 1
        specs = {}
        for m in ALL_MEASURES:
            for k in ("lin", "td"):
                c = F.col(f"_{k}_{m}")
                specs[f"_all_{k}_{m}"] = ("sum", F.when(is_conv, c).otherwise(F.lit(0.0)))
                specs[f"_open_{k}_{m}"] = ("sum", F.when(is_conv & ~F.col("sig_only"), c)
                                           .otherwise(F.lit(0.0)))
        order = [F.col("ts").desc(), F.col("kind").desc(), F.col("_conv_id"),
                 F.col("vnum"), F.col("visit_id")]
        scanned = running(u, ["identity"], order, -self.bucket, specs)
        t = scanned.where(F.col("kind") == 0)
        cols = []
        for m in ALL_MEASURES:
            lin = F.when(F.col("is_sig"), F.col(f"_all_lin_{m}")).otherwise(
                F.col(f"_open_lin_{m}"))
            td = F.when(F.col("is_sig"), F.col(f"_all_td_{m}")).otherwise(F.col(f"_open_td_{m}"))
            cols.append(lin.alias(f"{m}_linear"))
            cols.append((F.col("g") * td).alias(f"{m}_time_decay"))
        return t.select("visit_id", *cols)

    def single_touch_visit_credit(self) -> DataFrame:
        """Per credited visit: the measures of the three single-touch models."""
        led = self.single_touch()
        vals = _measure_values(F.col("conversion_kind"), F.col("amount"), F.col("is_approved"),
                               F.col("is_failed"))
        aggs = []
        for model in SINGLE_TOUCH:
            hit = F.col("model") == F.lit(model)
            for m, v in vals.items():
                aggs.append(F.sum(F.when(hit, v)).alias(f"{m}_{model}"))
        return led.groupBy("visit_id").agg(*aggs)

    def credited_mart(self, mart: DataFrame | None = None) -> DataFrame:
        """The mart with per-visit credit of every model, zero-filled.

        Columns are the mart's plus ``<measure><suffix>`` for the five
        measures and ``conversions_count`` (credited weight of all
        conversions) of each model; last-click carries no suffix. ``mart``
        (default: the frame the touches came from) must hold the same
        in-window visits, with any extra columns. The scans
        carry only narrow rows; the credit joins back on the visit id, and
        both credit tables hold at most one row per visit.
        """
        mart = self.mart if mart is None else mart
        frac = self._fractional_touch_credit()
        single = self.single_touch_visit_credit()
        j = mart.join(frac, "visit_id", "left").join(single, "visit_id", "left")
        cols = []
        for model in MODELS:
            for m in ALL_MEASURES:
                cols.append(F.coalesce(F.col(f"{m}_{model}"), F.lit(0.0)).alias(
                    f"{m}{SUFFIX[model]}"))
        return j.select(*mart.columns, *cols)


def credit_columns(credited: DataFrame) -> DataFrame:
    """The wide per-visit credit measures of the visit mart (25 columns)."""
    return credited.select("visit_id", *[f"{m}{SUFFIX[model]}" for model in MODELS
                                         for m in MEASURES])
