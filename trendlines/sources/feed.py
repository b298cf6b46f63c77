"""The raw status feed: one JSON document per line, as landed.

Lines are statuses or notices ('delete', 'limit', 'scrub_geo', 'warning'),
plus broken lines (empty, blank, a lone byte-order mark, truncated JSON, HTML
error pages). Every line is parsed once; the result classifies the line and,
for statuses, gives the post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlines.functions.timefmt import parse_feed_date

# Top-level keys of notices, in the order they are tested.
NOTICE_KINDS = ("delete", "limit", "scrub_geo", "warning")
STATUS = "status"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"


def _member(document: Column, path: str, kind: str = "variant") -> Column:
    return F.try_variant_get(document, path, kind)


def _is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _whole_number(document: Column, path: str) -> Column:
    """The 64-bit integer at a path; null for anything else there."""
    return F.when(F.schema_of_variant(_member(document, path)) == "BIGINT", _member(document, path, "bigint"))


def classify_lines(lines: DataFrame, line: str = "line", ids: dict[str, str] | None = None) -> DataFrame:
    """Add ``kind`` and ``doc`` to every line.

    A line that is not one complete JSON object is 'malformed'. An object with a
    notice key, whatever its value, is that notice. It is a 'status' if its text
    and user name are strings, else 'incomplete'. ``doc`` holds the fields of a
    post; a retweet count that is no whole number is null. ``ids`` names further
    columns of whole numbers and their paths in the document.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of a repeated key the last one counts
    # In a list before its own hash, a line with anything behind its object moves the hash or cuts it off.
    mark = F.xxhash64(line)
    parsed = lines.withColumn("_all", F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(","), mark.cast("string"), F.lit("]"))))
    parsed = parsed.withColumn("_one", F.when(_member(F.col("_all"), "$[1]", "bigint") == mark, _member(F.col("_all"), "$[0]")))
    one = F.col("_one")
    whole = F.coalesce(F.schema_of_variant(one).startswith("OBJECT"), F.lit(False))
    kind = F.when(~whole, F.lit(MALFORMED))
    for k in NOTICE_KINDS:
        kind = kind.when(_member(one, f"$.{k}").isNotNull(), F.lit(k))
    usable = _is_text(_member(one, "$.text")) & _is_text(_member(one, "$.user.name"))
    kind = kind.when(usable, F.lit(STATUS)).otherwise(F.lit(INCOMPLETE))
    doc = F.struct(_member(one, "$.created_at", "string").alias("created_at"), _member(one, "$.text", "string").alias("text"),
                   _whole_number(one, "$.retweet_count").alias("retweet_count"),
                   F.struct(_member(one, "$.user.name", "string").alias("name"),
                            _member(one, "$.user.screen_name", "string").alias("screen_name")).alias("user"))
    found = [_whole_number(one, path).alias(name) for name, path in (ids or {}).items()]
    return parsed.select(*lines.columns, kind.alias("kind"), doc.alias("doc"), *found)


def triage(lines: DataFrame) -> DataFrame:
    """Every line with its kind: line_id, received_at, kind."""
    return classify_lines(lines).select("line_id", "received_at", "kind")


def split_classified(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into (posts, quarantine).

    posts: line_id, username, screen_name, text, ts, retweet_count.
    quarantine: line_id, received_at, kind, line, for every line that gives no post.
    """
    posts = project_posts(keep_statuses(parsed))
    quarantine = (parsed.where(F.col("kind") != STATUS)
                  .select("line_id", "received_at", "kind", "line"))
    return posts, quarantine


def split_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and split raw lines into (posts, quarantine).

    Both outputs share one lazy plan; to parse each line only once when writing
    both, checkpoint ``classify_lines`` first and use ``split_classified``.
    """
    return split_classified(classify_lines(lines))


def feed_posts(lines: DataFrame) -> DataFrame:
    """The statuses of the feed as posts."""
    return split_feed(lines)[0]


def as_counting_posts(posts: DataFrame) -> DataFrame:
    """Feed posts in the shape of the posts table for the counting jobs.

    The line id stands in for the post id; posts with no readable creation
    time are not counted.
    """
    return (posts.where(F.col("ts").isNotNull())
            .select(F.col("line_id").alias("post_id"), "username", "screen_name", "text",
                    F.col("ts").alias("created_at")))


def read_statuses(spark, path: str, streaming: bool = False) -> DataFrame:
    """Landed JSON-lines files of the status feed as (line_id, received_at, line).

    Each line is kept as text and parsed later, so broken lines can be classified
    and quarantined instead of failing the read. ``line_id`` is unique within
    one read; ``received_at`` is when the line was read. With ``streaming`` new
    files are picked up as they land, and the lines get their ids from
    ``number_lines`` in each micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path).select(F.current_timestamp().alias("received_at"), F.col("value").alias("line"))
    return lines if streaming else number_lines(lines)


def number_lines(lines: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add a ``line_id`` made of the micro-batch and the line's position in it."""
    return lines.select(F.xxhash64(F.lit(batch_id), F.monotonically_increasing_id()).alias("line_id"), "received_at", "line")


def keep_statuses(parsed: DataFrame) -> DataFrame:
    """Classified lines that are usable statuses; notices and broken lines are left out."""
    return parsed.where(F.col("kind") == STATUS)


def project_posts(statuses: DataFrame, author: str = "name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten statuses to posts: line_id, username, screen_name, text, ts, retweet_count.

    ``author='screen_name'`` takes the handle as the author instead of the
    display name, so one person is one key. ``keep`` names columns to keep after the line id.
    """
    d = F.col("doc")
    return statuses.select("line_id", *keep,
                           d["user"][author].alias("username"),
                           d["user"]["screen_name"].alias("screen_name"),
                           d["text"].alias("text"),
                           parse_feed_date(d["created_at"]).alias("ts"),
                           d["retweet_count"].alias("retweet_count"))
