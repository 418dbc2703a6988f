"""Member analytics: continuous spells, retention cohorts, churn risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import timecols as tc
from turnstile.operators import common as c
from turnstile.session import pin
from turnstile.sources.tables import Tables

TERM_STATES = ["active", "expired"]


def membership_spells(t: Tables) -> DataFrame:
    """Merge each member's consecutive or overlapping terms in a gym into continuous spells.

    Terms ordered by start join the current spell when they start on or before
    the day after the latest end seen so far (gaps and islands over a window).
    """
    m = t.memberships.filter(F.col("status").isin(TERM_STATES))
    keys = ["gym_id", "user_id"]
    order = [F.col("start_date"), F.col("end_date"), F.col("id")]
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = m.withColumn("_reach", F.max("end_date").over(before))
    m = m.withColumn("_new", (F.col("_reach").isNull() | (F.col("start_date") > F.date_add("_reach", 1))).cast("int"))
    m = m.withColumn("spell_no", F.sum("_new").over(upto).cast("int"))
    return m.groupBy(*keys, "spell_no").agg(
        F.min("start_date").alias("spell_start"), F.max("end_date").alias("spell_end"),
        F.count(F.lit(1)).alias("terms"))


def _months_from(cohort, d):
    return (F.year(d) - F.year(cohort)) * 12 + F.month(d) - F.month(cohort)


def retention_cohorts(t: Tables, horizon: int = 12) -> DataFrame:
    """Per gym and first-term month: members still holding a term 0..``horizon`` months later.

    A member counts at month k when a term covers the first day of cohort month
    + k.  Each term is turned directly into the range of k it covers, so no
    member x month x term combinations are formed.
    """
    m = t.memberships.filter(F.col("status").isin(TERM_STATES) & F.col("start_date").isNotNull())
    keys = ["gym_id", "user_id"]
    cohorts = m.groupBy(*keys).agg(F.trunc(F.min("start_date"), "MM").alias("cohort_month"))
    terms = m.select(*keys, "start_date", "end_date").join(cohorts, keys, "inner")
    first_k = _months_from(F.col("cohort_month"), F.col("start_date")) + F.when(
        F.dayofmonth("start_date") > 1, 1).otherwise(0)
    last_k = _months_from(F.col("cohort_month"), F.col("end_date"))
    lo, hi = F.greatest(first_k, F.lit(0)), F.least(last_k, F.lit(horizon))
    covered = terms.filter(lo <= hi).select(*keys, "cohort_month", F.explode(F.sequence(lo, hi)).alias("k"))
    retained = covered.distinct().groupBy("gym_id", "cohort_month", "k").agg(F.count(F.lit(1)).alias("retained"))
    sizes = cohorts.groupBy("gym_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    out = grid.join(retained, ["gym_id", "cohort_month", "k"], "left")
    return out.select("gym_id", "cohort_month", F.col("k").cast("int").alias("k"), "cohort_size",
                      F.coalesce("retained", F.lit(0)).cast("long").alias("retained"))


COUNTED = ["visits", "bookings", "no_shows", "payments"]


def _activity(t: Tables) -> DataFrame:
    """Check-ins, booked classes, no-shows and payments per member and local day."""
    def part(df, day, **counts):
        return df.select("gym_id", "user_id", day.alias("d"),
                         *[counts.get(x, F.lit(0)).cast("long").alias(x) for x in COUNTED])

    one = F.lit(1)
    days = t.class_instances.select(F.col("id").alias("class_instance_id"), "class_date")
    booked = t.bookings.join(days, "class_instance_id", "inner")
    paid = c.with_clock(c.paid_payments(t), t, "1970-01-01", cols=("tz",))
    every = (part(c.local_checkins(t), F.col("local_date"), visits=one)
             .unionByName(part(booked, F.col("class_date"), bookings=one, no_shows=c.is_true(F.col("status") == "no_show")))
             .unionByName(part(paid, F.to_date(tc.to_local("created_at", F.col("tz"))), payments=one)))
    return every.filter(F.col("d").isNotNull()).groupBy("gym_id", "user_id", "d").agg(*[F.sum(x).alias(x) for x in COUNTED])


def _activity_by_term(t: Tables, terms: DataFrame, days: int = 30) -> DataFrame:
    """Each member's activity up to the term's ``scored_on``; check-ins only of the last ``days`` days.

    Activity and term markers are merged into one timeline per member; running
    counts read at a term's two markers avoid pairing every event with every term.
    """
    keys = ["gym_id", "user_id"]
    marker = F.inline(F.array(F.struct(F.col("scored_on").alias("d"), F.lit(1).alias("_side")),
                              F.struct(F.date_sub("scored_on", days).alias("d"), F.lit(2).alias("_side"))))
    marks = terms.select(*keys, F.col("id").alias("_term"), marker)
    line = _activity(t).withColumn("_side", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    run = Window.partitionBy(*keys).orderBy("d", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.select("_term", "_side", *[F.coalesce(F.sum(x).over(run), F.lit(0)).alias(x) for x in COUNTED])
    at_end = {x: F.max(F.when(F.col("_side") == 1, F.col(x))) for x in COUNTED}
    before = F.max(F.when(F.col("_side") == 2, F.col("visits")))
    return line.filter(F.col("_term").isNotNull()).groupBy(F.col("_term").alias("id")).agg(
        (at_end["visits"] - before).alias("recent_checkins"), *[at_end[x].alias(x) for x in COUNTED[1:]])


FEATURES = ["term_days", "price", "prior_terms", "recent_checkins", "no_shows", "bookings", "payments"]
LEAD_DAYS = 7  # terms are measured this long before they end


def term_features(t: Tables, as_of) -> DataFrame:
    """One row per active or expired term with its member's history as known on ``scored_on``.

    That day is a week before the term ends (its first day, if shorter), or the
    last whole day before ``as_of`` where that is earlier, so past terms are
    learnt from what was known while they ran.  Whether a term renews by itself
    is left out: an ended term no longer shows what was set.
    """
    m = c.with_clock(t.memberships.filter(F.col("status").isin(TERM_STATES)), t, as_of)
    near_end = F.greatest(F.col("start_date"), F.date_sub("end_date", LEAD_DAYS))
    m = m.withColumn("scored_on", F.least(near_end, F.date_sub("today", 1)))
    prior = Window.partitionBy("gym_id", "user_id").orderBy("start_date", "id")
    m = m.withColumn("prior_terms", (F.row_number().over(prior) - 1).cast("double"))
    plans = t.membership_types.select(F.col("id").alias("membership_type_id"), F.col("price").cast("double").alias("price"))
    f = m.join(plans, "membership_type_id", "left").join(_activity_by_term(t, m), "id", "left")
    return f.select(
        "id", "gym_id", "user_id", "start_date", "end_date", "status", "scored_on", "prior_terms",
        F.datediff("end_date", "start_date").cast("double").alias("term_days"),
        *[F.coalesce(F.col(x).cast("double"), F.lit(0.0)).alias(x)
          for x in ("price", "recent_checkins", "no_shows", "bookings", "payments")])


def renewal_labels(t: Tables, as_of, grace_days: int = 30) -> DataFrame:
    """Terms whose outcome is known at ``as_of``: label 1 when no next term starts within the grace."""
    m = t.memberships.filter(F.col("status").isin(TERM_STATES))
    keys = ["gym_id", "user_id"]
    after = Window.partitionBy(*keys).orderBy("start_date", "id").rowsBetween(1, Window.unboundedFollowing)
    m = m.withColumn("_next_start", F.min("start_date").over(after))
    cutoff = F.lit(tc.utc_date(as_of) - dt.timedelta(days=grace_days))
    known = m.filter(F.col("end_date") <= cutoff)
    churned = F.col("_next_start").isNull() | (F.col("_next_start") > F.date_add("end_date", grace_days))
    return known.select("id", churned.cast("double").alias("label"))


def churn_risk_scores(t: Tables, as_of, seed: int = 7) -> tuple[DataFrame, dict]:
    """Score live members' risk of not renewing within 30 days of their term's end.

    A logistic regression (Spark ML, trained on executors) learns from terms
    whose outcome is already known; 20% of them are held out to report AUC.
    Returns ``(scores, metrics)``, scores holding one row per live membership.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = pin(term_features(t, as_of))
    labelled = feats.join(renewal_labels(t, as_of), "id", "inner")
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    live_ids = c.live_memberships(t, as_of).select("id")
    live = feats.join(live_ids, "id", "left_semi")
    scored = model.transform(live)
    from pyspark.ml.functions import vector_to_array

    scores = scored.select(F.col("id").alias("membership_id"), "gym_id", "user_id", "end_date",
                           vector_to_array("probability")[1].alias("churn_risk"))
    return scores, {"held_out_auc": auc, "train_rows": train.count(), "held_out_rows": held_out.count()}


def member_lifetime_value(t: Tables) -> DataFrame:
    """Per member and gym: paid total, active or expired terms held, and days covered by their spells.

    Days covered count each calendar day once even where terms overlap (from
    the merged spells).
    """
    keys = ["gym_id", "user_id"]
    spells = membership_spells(t).groupBy(*keys).agg(
        F.sum(F.col("terms")).alias("terms"),
        F.sum(F.datediff("spell_end", "spell_start") + 1).cast("long").alias("days_covered"),
        F.min("spell_start").alias("first_start"), F.max("spell_end").alias("last_end"))
    paid = c.paid_payments(t).groupBy(*keys).agg(F.sum("amount").alias("paid_total"))
    out = spells.join(paid, keys, "full_outer")
    return out.select(*keys, F.coalesce("paid_total", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("paid_total"),
                      F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
                      F.coalesce("days_covered", F.lit(0)).cast("long").alias("days_covered"), "first_start", "last_end")
