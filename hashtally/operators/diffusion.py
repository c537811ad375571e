"""How hashtags and texts spread: surges, adoption by authors, and copied posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtally.functions.hashtags import MENTIONS_CTE_SQL, fold_case
from hashtally.operators.graph import account_key, mentioned_accounts
from hashtally.operators.mentions import tags_only
from hashtally.operators.quality import dedupe_posts

SPIKE_MULTIPLE = 3
SPIKE_LEAST = 5
DAY_HOURS = 24
# One or more marks that a repost puts before the text it copies.
REPOST_MARKS = r"\A(?:RT @[A-Za-z0-9_]+: )+"
# The mark of one repost, with the account it copies.
REPOST = r"\ART @([A-Za-z0-9_]+): "


def hashtag_spike_alerts(tweets: DataFrame, multiple: int = SPIKE_MULTIPLE, least: int = SPIKE_LEAST) -> DataFrame:
    """``hour, hashtag, mentions, trailing_average``: hours with at least ``least``
    mentions and more than ``multiple`` times the average of the 24 hours before.

    Hours without a full day of posts before them give no alert.  The window runs over
    one row per tag and hour.
    """
    hour = F.floor(F.unix_seconds("date") / 3600)
    dated = tweets.where(F.col("date").isNotNull()).select(hour.alias("hour_no"), "text", "hashtags")
    hourly = tags_only(dated, ["hour_no"]).groupBy("hashtag", "hour_no").agg(F.count(F.lit(1)).alias("mentions"))
    before = Window.partitionBy("hashtag").orderBy("hour_no").rangeBetween(-DAY_HOURS, -1)
    trailing = hourly.withColumn("before", F.coalesce(F.sum("mentions").over(before), F.lit(0)))
    first = dated.agg(F.min("hour_no").alias("first_hour"))  # one row
    alerts = trailing.join(F.broadcast(first), F.col("hour_no") >= F.col("first_hour") + DAY_HOURS).where(
        (F.col("mentions") >= least) & (F.col("mentions") * DAY_HOURS > F.col("before") * multiple))
    return alerts.select(F.timestamp_seconds(F.col("hour_no") * 3600).alias("hour"), "hashtag", "mentions",
                         (F.col("before") / DAY_HOURS).alias("trailing_average"))


def hashtag_adoption_lag(tweets: DataFrame) -> DataFrame:
    """``hashtag, user_name, first_use, lag_seconds``: authors who took a tag up after its
    first mention, and how many whole seconds after."""
    dated = tweets.where(F.col("date").isNotNull()).select("user_name", "date", "text", "hashtags")
    uses = tags_only(dated, ["user_name", "date"]).groupBy("hashtag", "user_name").agg(F.min("date").alias("first_use"))
    starts = uses.groupBy("hashtag").agg(F.min("first_use").alias("start"))
    later = uses.join(starts, "hashtag").where(F.col("user_name").isNotNull() & (F.col("first_use") > F.col("start")))
    lag = F.floor((F.unix_micros("first_use") - F.unix_micros("start")) / 1_000_000).cast("long")
    return later.select("hashtag", "user_name", "first_use", lag.alias("lag_seconds"))


def copied_post_groups(tweets: DataFrame) -> DataFrame:
    """``first_id, posts, authors, first_posted, last_posted`` of every text that two or
    more posts share, apart from repost marks, case and white space."""
    plain = F.regexp_replace(fold_case(F.regexp_replace("text", REPOST_MARKS, "")), r"[ \t\r\n]+", " ")
    posts = dedupe_posts(tweets).select("id", "user_name", "date", F.trim(plain).alias("plain")).where(F.length("plain") > 0)
    groups = posts.groupBy("plain").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("posts"), F.count_distinct("user_name").alias("authors"),
        F.min("date").alias("first_posted"), F.max("date").alias("last_posted"))
    return groups.where(F.col("posts") > 1).drop("plain")


def tag_lookups(uses: DataFrame, mentions: DataFrame) -> DataFrame:
    """``fewer, more, asks, hashtag, use``: tags to look up for the two accounts of a mention.

    They are those of the account that used fewer tags, so accounts with many tags and many
    mentions don't multiply.  ``asks`` tells whether that account is the one that mentions.
    """
    used = uses.groupBy("account").agg(F.count(F.lit(1)).alias("tags"))
    pairs = mentions.groupBy("account", "other").agg(F.min("date").alias("since"), F.max("date").alias("latest"))
    pairs = pairs.join(used, "account").join(used.toDF("other", "other_tags"), "other")
    asks = F.col("tags") <= F.col("other_tags")
    pairs = pairs.select(F.when(asks, F.col("account")).otherwise(F.col("other")).alias("fewer"),
                         F.when(asks, F.col("other")).otherwise(F.col("account")).alias("more"), asks.alias("asks"), "since", "latest")
    in_time = F.when(F.col("asks"), F.col("since") <= F.col("use")).otherwise(F.col("use") < F.col("latest"))
    own = uses.select(F.col("account").alias("fewer"), "hashtag", F.col("first_use").alias("use"))
    return pairs.join(own, "fewer").where(in_time).select("fewer", "more", "asks", "hashtag", "use")


def hashtag_spread_exposure(posts: DataFrame) -> DataFrame:
    """``hashtag, adopters, exposed, share``: how many accounts used a tag, and how many of
    them had by then mentioned an account that already used it.

    The question for an account, a mentioned account and a tag is when the last mention up to
    the own first use was.  Mentions and questions are merged by day, and one row per day
    carries the last mention on, so no tag and no pair of accounts gathers in one task.
    """
    named = posts.where(F.col("date").isNotNull()).select(
        F.nullif(account_key(F.col("user_handle")), F.lit("")).alias("account"), "date", "text", "hashtags",
    ).where(F.col("account").isNotNull())
    uses = tags_only(named, ["account", "date"]).groupBy("account", "hashtag").agg(F.min("date").alias("first_use"))
    uses = uses.checkpoint(eager=True)
    mentions = named.select("account", "date", F.explode_outer(mentioned_accounts(F.col("text"))).alias("other")).where(
        F.col("other").isNotNull() & (F.col("other") != F.col("account"))).distinct().checkpoint(eager=True)

    asked = tag_lookups(uses, mentions)
    asked = asked.join(uses.select(F.col("account").alias("more"), "hashtag", F.col("first_use").alias("more_use")), ["more", "hashtag"]).select(
        "hashtag", *[F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)).alias(name) for name, a, b in (
            ("account", "fewer", "more"), ("other", "more", "fewer"), ("first_use", "use", "more_use"), ("other_use", "more_use", "use"))])
    asked = asked.where(F.col("other_use") < F.col("first_use"))
    events = mentions.select("account", "other", "date", F.col("date").alias("mentioned")).unionByName(
        asked.select("account", "other", F.col("first_use").alias("date"), "hashtag", "other_use"), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("date"))
    key = ["account", "other"]
    days = events.groupBy(*key, "day").agg(F.max("mentioned").alias("latest"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, "day", F.max("latest").over(before).alias("carried"))
    upto = Window.partitionBy(*key, "day").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("in_day", F.max("mentioned").over(upto)).where(F.col("hashtag").isNotNull())
    exposed = answered.join(days, [*key, "day"]).where(F.coalesce("in_day", "carried") > F.col("other_use"))
    exposed = exposed.select("account", "hashtag").distinct().groupBy("hashtag").agg(F.count(F.lit(1)).alias("exposed"))
    adopters = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("adopters"))
    counted = adopters.join(exposed, "hashtag", "left").fillna(0, ["exposed"])
    return counted.select("hashtag", "adopters", "exposed", (F.col("exposed") / F.col("adopters")).alias("share"))


def repost_sources(posts: DataFrame) -> DataFrame:
    """``post_id, source_id``: every repost whose copied post is in the table.

    The source is the post by the named account with exactly the copied text, of several the
    one with the lowest id.
    """
    copied = posts.select("post_id", F.lower(F.regexp_extract("text", REPOST, 1)).alias("account"),
                          F.regexp_replace("text", REPOST, "").alias("text"), F.rlike("text", F.lit(REPOST)).alias("is_copy"))
    written = posts.select(account_key(F.col("user_handle")).alias("account"), "text", "post_id")
    sources = written.groupBy("account", "text").agg(F.min("post_id").alias("source_id"))
    return copied.where("is_copy").join(sources, ["account", "text"]).select("post_id", "source_id")


def repost_cascades(posts: DataFrame) -> DataFrame:
    """``post_id, reposts, depth, accounts, audience`` of every post that was reposted and is
    not itself a repost of a post in the table.

    Each round doubles the steps that a repost looks back, so long chains take few rounds.  A
    copied text is shorter than its repost, so no chain closes into a ring.
    """
    paths = repost_sources(posts).select("post_id", F.col("source_id").alias("root"), F.lit(1).alias("depth"))
    paths = paths.checkpoint(eager=True)
    while True:
        further = paths.select(F.col("post_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = paths.join(further, "root", "left").checkpoint(eager=True)
        paths = joined.select("post_id", F.coalesce("next", "root").alias("root"),
                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if not joined.where(F.col("next").isNotNull()).limit(1).count():
            break
    writers = posts.select("post_id", F.nullif(account_key(F.col("user_handle")), F.lit("")).alias("account"), "user_followers")
    by_account = paths.join(writers, "post_id").groupBy("root", "account").agg(
        F.count(F.lit(1)).alias("reposts"), F.max("depth").alias("depth"),
        F.coalesce(F.max("user_followers"), F.lit(0)).alias("followers"))
    real = F.col("account").isNotNull()
    return by_account.groupBy(F.col("root").alias("post_id")).agg(
        F.sum("reposts").alias("reposts"), F.max("depth").cast("int").alias("depth"), F.count("account").alias("accounts"),
        F.sum(F.when(real, F.col("followers")).otherwise(0)).cast("long").alias("audience"))


# Reference SQL (DuckDB), used by the tests.
HASHTAG_SPIKE_ALERTS_SQL = MENTIONS_CTE_SQL + """,
hourly AS (SELECT hashtag, date_trunc('hour', date) AS hour, count(*) AS mentions
           FROM mentions WHERE date IS NOT NULL GROUP BY ALL),
averaged AS (SELECT a.hour, a.hashtag, a.mentions, coalesce(sum(b.mentions), 0) / 24.0 AS trailing_average
             FROM hourly a LEFT JOIN hourly b
               ON a.hashtag = b.hashtag AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
             GROUP BY ALL)
SELECT hour, hashtag, mentions, CAST(trailing_average AS DOUBLE) AS trailing_average FROM averaged
WHERE mentions >= 5 AND mentions > 3 * trailing_average
  AND hour >= (SELECT date_trunc('hour', min(date)) FROM tweets) + INTERVAL 24 HOUR
"""
HASHTAG_ADOPTION_LAG_SQL = MENTIONS_CTE_SQL + """,
starts AS (SELECT hashtag, min(date) AS start FROM mentions GROUP BY hashtag)
SELECT m.hashtag, user_name, min(date) AS first_use,
       CAST(floor((epoch_us(min(date)) - epoch_us(min(start))) / 1000000) AS BIGINT) AS lag_seconds
FROM mentions m JOIN starts USING (hashtag) WHERE user_name IS NOT NULL AND date IS NOT NULL
GROUP BY m.hashtag, user_name HAVING min(date) > min(start)
"""
# Plain self-joins of posts, mentions and reposts.
_ACCOUNT = "nullif(lower(regexp_replace({}, '[^A-Za-z0-9_]', '', 'g')), '')"
HASHTAG_SPREAD_EXPOSURE_SQL = MENTIONS_CTE_SQL.replace("FROM tweets", "FROM timeline_posts") + f""",
named AS (SELECT *, {_ACCOUNT.format("user_handle")} AS account FROM posts WHERE date IS NOT NULL),
uses AS (SELECT n.account, hashtag, min(n.date) AS first_use FROM mentions m JOIN named n USING (post_no)
         WHERE n.account IS NOT NULL GROUP BY ALL),
talks AS (SELECT DISTINCT account, date, lower(u.handle) AS other
          FROM named, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS u(handle)
          WHERE account IS NOT NULL AND lower(u.handle) <> account),
exposed AS (SELECT DISTINCT a.account, a.hashtag
            FROM uses a JOIN talks t ON t.account = a.account AND t.date <= a.first_use
                 JOIN uses b ON b.account = t.other AND b.hashtag = a.hashtag AND b.first_use < t.date)
SELECT hashtag, count(*) AS adopters, count(e.account) AS exposed, count(e.account) / count(*) AS share
FROM uses LEFT JOIN exposed e USING (account, hashtag) GROUP BY hashtag
"""
REPOST_CASCADES_SQL = f"""
WITH RECURSIVE accounts AS (SELECT *, {_ACCOUNT.format("user_handle")} AS account FROM timeline_posts),
copies AS (SELECT post_id, lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1)) AS account,
                  regexp_replace(text, '^RT @[A-Za-z0-9_]+: ', '') AS text
           FROM timeline_posts WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+: ')),
parents AS (SELECT c.post_id, min(s.post_id) AS source_id
            FROM copies c JOIN accounts s ON s.account = c.account AND s.text = c.text GROUP BY ALL),
walk AS (SELECT post_id, source_id AS root, 1 AS depth FROM parents
         UNION ALL SELECT w.post_id, p.source_id, w.depth + 1 FROM walk w JOIN parents p ON p.post_id = w.root),
reposts AS (SELECT w.*, a.account, coalesce(a.user_followers, 0) AS followers
            FROM walk w JOIN accounts a USING (post_id) WHERE w.root NOT IN (SELECT post_id FROM parents)),
audience AS (SELECT root, sum(most) AS audience
             FROM (SELECT root, account, max(followers) AS most FROM reposts WHERE account IS NOT NULL GROUP BY ALL) GROUP BY root)
SELECT root AS post_id, count(*) AS reposts, CAST(max(depth) AS INTEGER) AS depth, count(DISTINCT account) AS accounts,
       CAST(coalesce(min(audience), 0) AS BIGINT) AS audience
FROM reposts LEFT JOIN audience USING (root) GROUP BY root
"""
