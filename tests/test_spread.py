"""Exposure to tags and repost cascades on rows made up for the test."""

from hashtally.operators import diffusion

SCHEMA = "post_id long, user_handle string, date string, text string, hashtags string, user_followers long"


def posts(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA).selectExpr("* except (date)", "timestamp(date) date")


def test_exposure_needs_a_mention_between_both_first_uses(spark):
    rows = posts(spark, [
        ("ann", "2025-03-01 10:00:00", "first #tag", None, 1),
        ("Bob", "2025-03-01 11:00:00", "RT @Ann: first #tag", None, 1),        # the repost itself
        ("cyd", "2025-03-01 10:00:00", "@ann #tag", None, 1),                  # at the same time: not earlier
        ("dan", "2025-03-01 09:00:00", "@ann hello", None, 1),                 # mentioned before Ann's first use
        ("dan", "2025-03-03 09:00:00", "#tag", None, 1),
        ("eve", "2025-03-01 12:00:00", "@ann hello", None, 1),                 # carried over a day
        ("eve", "2025-03-03 09:00:00", "me @eve #tag", None, 1),
        ("fay", "2025-03-04 09:00:00", "@fay #tag", None, 1),                  # only mentions itself
        ("fay", "2025-03-04 10:00:00", "@ann too late", None, 1),
        (None, "2025-03-04 10:00:00", "@ann #tag", None, 1), ("gus", None, "@ann #tag", None, 1)])
    for table in (rows, rows.unionByName(rows)):
        found = diffusion.hashtag_spread_exposure(table).collect()
        assert [(r.hashtag, r.adopters, r.exposed, r.share) for r in found] == [("tag", 6, 2, 2 / 6)]
    assert diffusion.hashtag_spread_exposure(rows.limit(0)).count() == 0


def test_lookups_dont_multiply_tags_by_mentions(spark):
    # Made-up accounts: one used 40 tags and mentions 30 others that used one tag each.
    uses = spark.createDataFrame([("hub", f"t{i}", 5) for i in range(40)] + [(f"u{i}", "t1", 1) for i in range(30)],
                                 "account string, hashtag string, first_use int")
    mentions = spark.createDataFrame([("hub", f"u{i}", 3) for i in range(30)], "account string, other string, date int")
    assert diffusion.tag_lookups(uses, mentions).count() == 30


def test_cascades_follow_reposts_of_reposts(spark):
    rows = [("a", None, "text", None, 5), ("a", None, "text", None, 5)]
    last = "text"
    for i in range(6):  # each reposts the post before
        last = f"RT @{'a' if i == 0 else f'u{i - 1}'}: {last}"
        rows.append((f"u{i}", None, last, None, 10 * i or None))
    rows += [("u5", None, "RT @a: text", None, 70), (None, None, "RT @A: text", None, 900),
             ("b", None, "RT @gone: away", None, 1), ("c", None, "RT @b: RT @gone: away", None, None)]
    found = {r.post_id: tuple(r)[1:] for r in diffusion.repost_cascades(posts(spark, rows)).collect()}
    assert found == {0: (8, 6, 6, 10 + 20 + 30 + 40 + 70), 10: (1, 1, 1, 0)}
