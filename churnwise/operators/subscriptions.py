"""Who was subscribed when: spells, real churn dates and monthly churn rates.

``subscriptions`` has one row per period.  ``ended_on`` is the first day that is
no longer subscribed, NULL while the period runs; a period that ends on or
before its first day covers no day and is ignored.  Periods of one customer can
overlap, touch or leave breaks, so every analysis here works on *spells*:
periods joined as long as there is no day without a subscription between them.

Periods are reduced to one row per customer and first day before they are
sorted, so one account with very many periods stays small.  Spells stay
partitioned by customer, which the steps on top of them reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.months import date_month_index, index_of, month_index, month_string, utc_date
from churnwise.functions.numeric import money_sum, ratio_pct
from churnwise.functions.skew import keyed_join
from churnwise.functions.text import normalised
from churnwise.operators.revenue import CURRENT_ROWS_SQL, PERIOD_END, PERIOD_START, current_rows, zero_money

# Stands for the end of a period that still runs, in days since 1970.
RUNNING = 2**31 - 1

# Tickets are counted up to here, so that the 90 days after each lie in the data.
SUBJECTS_UNTIL = "2024-01-01"
SOON_DAYS = 90

_PERIODS_SQL = "SELECT * FROM subscriptions WHERE ended_on IS NULL OR ended_on > started_on"

# A period starts a spell if no other one covers or touches the day before it.
SUBSCRIPTION_SPELLS_SQL = f"""
WITH p AS ({_PERIODS_SQL}),
starts AS (
  SELECT DISTINCT customer_id, started_on FROM p a
  WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.customer_id = a.customer_id AND b.started_on < a.started_on
                    AND (b.ended_on IS NULL OR b.ended_on >= a.started_on))),
spells AS (
  SELECT p.customer_id, max(s.started_on) AS started_on, p.started_on AS own, p.ended_on
  FROM p JOIN starts s ON s.customer_id = p.customer_id AND s.started_on <= p.started_on
  GROUP BY p.subscription_id, p.customer_id, p.started_on, p.ended_on),
ends AS (
  SELECT customer_id, started_on, CASE WHEN count(*) = count(ended_on) THEN max(ended_on) END AS ended_on,
         count(*) AS periods
  FROM spells GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS spell_number, started_on, ended_on, periods,
       CAST(started_on - lag(ended_on) OVER w AS INTEGER) AS gap_days
FROM ends WINDOW w AS (PARTITION BY customer_id ORDER BY started_on)
"""

MONTHLY_CHURN_RATE_SQL = f"""
WITH months AS (
  SELECT CAST(s AS DATE) AS s, CAST(s + INTERVAL 1 MONTH AS DATE) AS e
  FROM range(DATE '{PERIOD_START[0]}-{PERIOD_START[1]:02}-01', DATE '{PERIOD_END[0]}-{PERIOD_END[1]:02}-02', INTERVAL 1 MONTH) t(s)),
grid AS (SELECT * FROM months, (SELECT DISTINCT billing_cycle FROM customers)),
days AS (
  SELECT c.customer_id, c.billing_cycle, m.s,
         bool_or(p.started_on <= m.s AND (p.ended_on IS NULL OR p.ended_on > m.s)) AS at_s,
         bool_or(p.started_on <= m.e AND (p.ended_on IS NULL OR p.ended_on > m.e)) AS at_e
  FROM customers c JOIN subscriptions p USING (customer_id), months m GROUP BY ALL),
n AS (
  SELECT billing_cycle, s, count(*) FILTER (WHERE at_s) AS at_start, count(*) FILTER (WHERE at_s AND NOT at_e) AS lost,
         count(*) FILTER (WHERE at_e AND NOT at_s) AS gained, count(*) FILTER (WHERE at_e) AS at_end
  FROM days GROUP BY 1, 2)
SELECT strftime(g.s, '%Y-%m') AS month, g.billing_cycle, coalesce(at_start, 0) AS at_start, coalesce(lost, 0) AS lost,
       coalesce(gained, 0) AS gained, coalesce(at_end, 0) AS at_end,
       CASE WHEN at_start > 0 THEN 100.0 * lost / at_start END AS churn_pct
FROM grid g LEFT JOIN n ON n.s = g.s AND n.billing_cycle IS NOT DISTINCT FROM g.billing_cycle
"""

CHURN_FLAG_RECONCILIATION_SQL = f"""
WITH last AS (
  SELECT customer_id, ended_on FROM ({SUBSCRIPTION_SPELLS_SQL}) QUALIFY spell_number = max(spell_number) OVER (PARTITION BY customer_id)),
c AS (
  SELECT c.customer_id, c.is_churned, last.ended_on AS churned_on,
         CASE WHEN last.customer_id IS NULL THEN 'no_subscription'
              WHEN is_churned = 1 AND last.ended_on IS NULL THEN 'churned_but_running'
              WHEN is_churned = 0 AND last.ended_on IS NOT NULL THEN 'active_but_ended' END AS problem
  FROM customers c LEFT JOIN last USING (customer_id) WHERE is_churned IN (0, 1))
SELECT * FROM c WHERE problem IS NOT NULL
"""

TICKET_SUBJECT_CHURN_SQL = f"""
WITH t AS (
  SELECT lower(trim(t.subject, ' ')) AS subject_norm,
         coalesce(s.ended_on - CAST(timezone('UTC', t.opened_at) AS DATE) <= {SOON_DAYS}, false) AS soon
  FROM support_tickets t JOIN ({SUBSCRIPTION_SPELLS_SQL}) s
    ON s.customer_id = t.customer_id AND CAST(timezone('UTC', t.opened_at) AS DATE) >= s.started_on
   AND (s.ended_on IS NULL OR CAST(timezone('UTC', t.opened_at) AS DATE) < s.ended_on)
  WHERE CAST(timezone('UTC', t.opened_at) AS DATE) < DATE '{SUBJECTS_UNTIL}')
SELECT subject_norm, count(*) AS tickets, count(*) FILTER (WHERE soon) AS before_churn,
       100.0 * before_churn / tickets AS churn_pct,
       churn_pct / nullif((SELECT 100.0 * count(*) FILTER (WHERE soon) / count(*) FROM t), 0) AS lift
FROM t GROUP BY 1
"""

ACTIVITY_SUBSCRIPTION_RECONCILIATION_SQL = f"""
WITH {CURRENT_ROWS_SQL},
months AS (
  SELECT CAST(s AS DATE) AS s, CAST(s + INTERVAL 1 MONTH AS DATE) AS e, strftime(s, '%Y-%m') AS month
  FROM range(DATE '{PERIOD_START[0]}-{PERIOD_START[1]:02}-01', DATE '{PERIOD_END[0]}-{PERIOD_END[1]:02}-02', INTERVAL 1 MONTH) t(s)),
subscribed AS (
  SELECT DISTINCT customer_id, month, true AS subscribed FROM ({_PERIODS_SQL}) p
  JOIN months ON started_on < e AND (ended_on IS NULL OR ended_on > s)),
active AS (SELECT customer_id, event_month AS month, true AS active, sum(mrr) AS mrr FROM current WHERE customer_id IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT * FROM subscribed FULL JOIN active USING (customer_id, month))
SELECT month, count(*) FILTER (WHERE subscribed AND active) AS subscribed_active,
       count(*) FILTER (WHERE subscribed AND active IS NULL) AS subscribed_silent,
       count(*) FILTER (WHERE active AND subscribed IS NULL) AS unsubscribed_active,
       CAST(coalesce(sum(mrr) FILTER (WHERE subscribed IS NULL), 0) AS DECIMAL(28,2)) AS unsubscribed_mrr
FROM months LEFT JOIN pairs USING (month) GROUP BY 1
"""


def _periods(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where("ended_on is null or ended_on > started_on")


def subscription_spells(subscriptions: DataFrame) -> DataFrame:
    """One row per customer and unbroken spell, numbered from 1 in date order.

    A period belongs to the running spell if it starts no later than the latest
    end so far, so a short period inside a long one doesn't end the spell.
    ``ended_on`` is NULL while any period of the spell runs; ``periods`` counts
    them; ``gap_days`` is the break since the spell before.

    Periods take few bytes, so Spark would join their partitions into one or two.
    The fixed number keeps them spread, as callers turn each spell into many months.
    """
    end = F.coalesce(F.unix_date("ended_on"), F.lit(RUNNING))
    by_day = _periods(subscriptions).groupBy("customer_id", "started_on").agg(F.max(end).alias("end"), F.count("*").alias("n"))
    by_day = by_day.repartition(int(subscriptions.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer_id")
    in_order = Window.partitionBy("customer_id").orderBy("started_on")
    latest_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.unix_date("started_on") <= latest_end, 0).otherwise(1)
    numbered = by_day.withColumn("begins", begins).withColumn("spell_number", F.sum("begins").over(in_order).cast("int"))
    spells = numbered.groupBy("customer_id", "spell_number").agg(
        F.min("started_on").alias("started_on"), F.max("end").alias("end"), F.sum("n").alias("periods")
    )
    spells = spells.withColumn("ended_on", F.when(F.col("end") < RUNNING, F.date_from_unix_date("end")))
    before = F.lag("ended_on").over(Window.partitionBy("customer_id").orderBy("spell_number"))
    return spells.select("customer_id", "spell_number", "started_on", "ended_on", "periods", F.date_diff("started_on", before).alias("gap_days"))


def _customer_months(subscriptions: DataFrame, since: Column, first: int, last: int) -> DataFrame:
    """One row per customer with the ``months`` (indexes from ``first`` to ``last``)
    that their spells cover, counted from the month ``since`` of each spell."""
    until = F.coalesce(date_month_index(F.date_sub("ended_on", 1)), F.lit(last))
    spells = subscription_spells(subscriptions).select(
        "customer_id", F.greatest(since, F.lit(first)).alias("since"), F.least(until, F.lit(last)).alias("until")
    )
    months = spells.where("since <= until").groupBy("customer_id").agg(F.collect_list(F.sequence("since", "until")).alias("months"))
    return months.select("customer_id", F.array_distinct(F.flatten("months")).alias("months"))


def month_starts_by_customer(subscriptions: DataFrame, first: int, last: int) -> DataFrame:
    """One row per customer with the ``months`` from ``first`` to ``last`` on whose
    first day they are subscribed; customers without any have no row."""
    return _customer_months(subscriptions, date_month_index(F.date_sub("started_on", 1)) + 1, first, last)


def subscribed_month_starts(subscriptions: DataFrame, first: int, last: int) -> DataFrame:
    """``customer_id`` and ``month`` (an index) of every month from ``first`` to
    ``last`` on whose first day the customer is subscribed, each pair once."""
    return month_starts_by_customer(subscriptions, first, last).select("customer_id", F.explode("months").alias("month"))


def monthly_churn_rate(customers: DataFrame, subscriptions: DataFrame, period=(PERIOD_START, PERIOD_END)) -> DataFrame:
    """Customers at the start of each month, lost, gained and left at its end, per
    billing cycle as stored, with the share lost.

    Who leaves and is back by the first day of the next month isn't lost.  Every
    month has a row for every cycle, with zeros where nobody was subscribed.
    Customers meet their spells once; all else runs on a row per month and cycle.
    """
    first, last = (index_of(*month) for month in period)
    own = Window.partitionBy("customer_id").orderBy("month")
    days = subscribed_month_starts(subscriptions, first, last + 1).select(
        "customer_id",
        "month",
        F.coalesce(F.lead("month").over(own) != F.col("month") + 1, F.lit(True)).alias("leaves"),
        F.coalesce(F.lag("month").over(own) != F.col("month") - 1, F.lit(True)).alias("came"),
    )
    counts = days.join(customers.select("customer_id", "billing_cycle"), "customer_id").groupBy("billing_cycle", "month").agg(
        F.count("*").alias("n"), F.count_if("leaves").alias("leaves"), F.count_if("came").alias("came")
    )
    cycles = customers.select(F.col("billing_cycle").alias("cycle")).distinct()
    grid = cycles.select("cycle", F.explode(F.sequence(F.lit(first), F.lit(last + 1))).alias("at"))
    filled = grid.join(counts, F.col("cycle").eqNullSafe(F.col("billing_cycle")) & (F.col("at") == F.col("month")), "left").fillna(0, ["n", "leaves", "came"])
    following = Window.partitionBy("cycle").orderBy("at")
    rates = filled.select(
        "at",
        month_string("at").alias("month"),
        F.col("cycle").alias("billing_cycle"),
        F.col("n").alias("at_start"),
        F.col("leaves").alias("lost"),
        F.lead("came").over(following).alias("gained"),
        F.lead("n").over(following).alias("at_end"),
    )
    return rates.where(F.col("at") <= last).select(
        "month", "billing_cycle", "at_start", "lost", "gained", "at_end", ratio_pct("lost", "at_start").alias("churn_pct")
    )


def churn_flag_reconciliation(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Customers whose 0/1 churn flag disagrees with their last spell.

    That spell ends with the customer's latest period, and runs if any does, so
    one aggregation finds it without ordering the periods.
    """
    last = _periods(subscriptions).groupBy("customer_id").agg(
        F.when(F.count("ended_on") == F.count("*"), F.max("ended_on")).alias("churned_on"), F.lit(True).alias("known")
    )
    churned = F.col("is_churned") == 1
    problem = (
        F.when(F.col("known").isNull(), "no_subscription")
        .when(churned & F.col("churned_on").isNull(), "churned_but_running")
        .when(~churned & F.col("churned_on").isNotNull(), "active_but_ended")
    )
    flagged = customers.where(F.col("is_churned").isin(0, 1)).join(last, "customer_id", "left")
    return flagged.select("customer_id", "is_churned", "churned_on", problem.alias("problem")).where("problem is not null")


def _current_spell(spells: Column, day: Column) -> Column:
    """The one of a customer's disjoint ``spells`` that covers ``day``, or NULL."""
    return F.get(F.filter(spells, lambda s: (s["started_on"] <= day) & (s["ended_on"].isNull() | (s["ended_on"] > day))), 0)


def ticket_subject_churn(
    support_tickets: DataFrame, subscriptions: DataFrame, until: str = SUBJECTS_UNTIL, soon_days: int = SOON_DAYS
) -> DataFrame:
    """How often tickets of each subject come at most ``soon_days`` before the end
    of the spell they were opened in, and that share against all tickets' (``lift``).

    Tickets are counted per customer, day and subject first.  They then meet one
    row per customer that holds all their spells; large accounts are split off,
    so their tickets stay spread over the cluster.
    """
    opened = support_tickets.select("customer_id", utc_date("opened_at").alias("day"), normalised("subject").alias("subject_norm"))
    opened = opened.where(F.col("day") < F.lit(until).cast("date")).groupBy("customer_id", "day", "subject_norm").agg(F.count("*").alias("n"))
    spells = subscription_spells(subscriptions).groupBy("customer_id").agg(F.collect_list(F.struct("started_on", "ended_on")).alias("spells"))
    found = keyed_join(opened, spells, "customer_id").withColumn("spell", _current_spell(F.col("spells"), F.col("day"))).where("spell is not null")
    soon = F.date_diff("spell.ended_on", "day") <= soon_days
    subjects = found.groupBy("subject_norm").agg(
        F.sum("n").alias("tickets"), F.coalesce(F.sum(F.when(soon, F.col("n"))), F.lit(0)).alias("before_churn")
    )
    overall = subjects.agg(ratio_pct(F.sum("before_churn"), F.sum("tickets"))).scalar()
    share = ratio_pct("before_churn", "tickets")
    return subjects.select("subject_norm", "tickets", "before_churn", share.alias("churn_pct"), F.try_divide(share, overall).alias("lift"))


def activity_subscription_reconciliation(revenue_events: DataFrame, subscriptions: DataFrame, period=(PERIOD_START, PERIOD_END)) -> DataFrame:
    """Per month, how many customers were subscribed on any day and had revenue
    events, only one of both, and the revenue of those without a subscription.

    Both tables are reduced to customers and months and stacked, so one aggregation
    tells the groups apart without a join.  Rows without a customer don't count.
    """
    first, last = (index_of(*month) for month in period)
    months = _customer_months(subscriptions, date_month_index("started_on"), first, last)
    subscribed = months.select("customer_id", F.explode("months").alias("month"), F.lit(True).alias("subscribed"))
    recordings = revenue_events.select("event_id", "recorded_at", "customer_id", month_index("event_month").alias("month"), "mrr")
    active = current_rows(recordings).select("customer_id", "month", "mrr", F.lit(True).alias("active"))
    active = active.where(F.col("month").between(first, last) & F.col("customer_id").isNotNull())
    customers = subscribed.unionByName(active, allowMissingColumns=True).groupBy("customer_id", "month").agg(
        F.count("subscribed").alias("subscribed"), F.count("active").alias("active"), F.sum("mrr").alias("mrr")
    )
    counts = customers.groupBy("month").agg(
        F.count_if(F.expr("subscribed > 0 and active > 0")).alias("subscribed_active"),
        F.count_if(F.col("active") == 0).alias("subscribed_silent"),
        F.count_if(F.col("subscribed") == 0).alias("unsubscribed_active"),
        money_sum(F.when(F.col("subscribed") == 0, F.col("mrr"))).alias("unsubscribed_mrr"),
    )
    months = revenue_events.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("month"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return months.join(counts, "month", "left").select(
        month_string("month").alias("month"),
        *map(count, ("subscribed_active", "subscribed_silent", "unsubscribed_active")),
        F.coalesce("unsubscribed_mrr", zero_money()).alias("unsubscribed_mrr"),
    )
