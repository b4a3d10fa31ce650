"""Run-log summaries over a ``(run_id, line_no, line)`` table.

A log line reads ``yyyyMMdd HH:mm:ss - <logger> -<LEVEL> - <message>``. The
summaries are those a job mails when it ends: a status with the first error,
a digest of error lines, and the tail of the log. Lines shipped twice (same
run, number and text) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATUS_MARKER = "ERROR:"
DIGEST_MARKERS = ("ERREUR", "ERROR")
DIGEST_OFFSET = 27  # the digest keeps the line from character 28 on

# time, logger (no " -" inside), level, message
LINE_PATTERN = r"(?s)^(\d{8} \d{2}:\d{2}:\d{2}) - ((?:(?! -).)*) -([A-Z]+) - (.*)$"


def status_columns(line, line_no, marker: str):
    has = F.coalesce(F.instr(line, marker) > 0, F.lit(False))
    detail = F.expr(f"substring(line, instr(line, '{marker}'))")
    first = F.min(F.when(has, F.struct(line_no.alias("no"), detail.alias("detail"))))
    return has, first


def log_run_status(run_logs: DataFrame, marker: str = STATUS_MARKER) -> DataFrame:
    """ERROR or SUCCESS per run, with the text of its first error from the marker on."""
    _, first = status_columns(F.col("line"), F.col("line_no"), marker)
    return (
        run_logs.groupBy("run_id")
        .agg(first.alias("first"))
        .select(
            "run_id",
            F.when(F.col("first").isNotNull(), "ERROR").otherwise("SUCCESS").alias("status"),
            F.col("first.detail").alias("detail"),
        )
    )


def _digest_filter(markers) -> F.Column:
    cond = None
    for m in markers:
        c = F.instr(F.col("line"), m) > 0
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def _digest(offset: int) -> F.Column:
    return F.substring(F.col("line"), offset + 1, 2147483647)


def log_error_digest(run_logs: DataFrame, offset: int = DIGEST_OFFSET, markers=DIGEST_MARKERS) -> DataFrame:
    """Distinct error texts per run: lines holding a marker, cut after ``offset`` characters."""
    return (
        run_logs.where(_digest_filter(markers))
        .select("run_id", _digest(offset).alias("digest"))
        .distinct()
    )


def log_tail(run_logs: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` lines of each run and its number of lines.

    ``dense_rank() <= n`` is planned as a group limit applied before the
    shuffle, so a very long run sends at most ``n`` line numbers per task.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
    tail = (
        run_logs.withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") <= n)
        .select("run_id", "line_no", "line")
        .distinct()
    )
    sizes = run_logs.groupBy("run_id").agg(F.countDistinct("line_no").alias("n_lines"))
    return tail.join(sizes, "run_id").select("run_id", "line_no", "line", "n_lines")


def run_log_mail_summary(
    run_logs: DataFrame, marker: str = STATUS_MARKER, offset: int = DIGEST_OFFSET, markers=DIGEST_MARKERS
) -> DataFrame:
    """Status, first error detail, digest size and line count per run."""
    _, first = status_columns(F.col("line"), F.col("line_no"), marker)
    return (
        run_logs.groupBy("run_id")
        .agg(
            first.alias("first"),
            F.countDistinct(F.when(_digest_filter(markers), _digest(offset))).alias("n_digest"),
            F.countDistinct("line_no").alias("n_lines"),
        )
        .select(
            "run_id",
            F.when(F.col("first").isNotNull(), "ERROR").otherwise("SUCCESS").alias("status"),
            F.col("first.detail").alias("detail"),
            "n_digest",
            "n_lines",
        )
    )


def _logged_at(line: F.Column) -> F.Column:
    """Time of a log line, without a time zone; null if the line has another form."""
    text = F.regexp_extract(line, LINE_PATTERN, 1)
    return F.regexp_replace(text, r"^(\d{4})(\d{2})(\d{2}) ", "$1-$2-$3 ").try_cast("timestamp_ntz")


def run_health_by_day(run_logs: DataFrame, marker: str = STATUS_MARKER) -> DataFrame:
    """Runs, failures, seconds taken and the slowest run per day on which runs start.

    A run lasts from its earliest line to its latest. Runs without any time
    share the row with a null day. Equal times go to the smallest ``run_id``.
    """
    failed, _ = status_columns(F.col("line"), F.col("line_no"), marker)
    at = _logged_at(F.col("line"))
    runs = run_logs.groupBy("run_id").agg(F.min(at).alias("start"), F.max(at).alias("end"), F.max(failed).alias("failed"))
    seconds = F.expr("CAST(CAST(end - start AS INTERVAL SECOND) AS BIGINT)")
    runs = runs.select("run_id", "failed", F.to_date("start").alias("run_date"), seconds.alias("seconds"))
    slowest = F.min(F.when(F.col("seconds").isNotNull(), F.struct(-F.col("seconds"), "run_id")))
    return (
        runs.groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.count_if("failed").alias("n_failed"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("longest_seconds"),
            slowest.alias("slowest"),
        )
        .select("run_date", "n_runs", "n_failed", "total_seconds", "longest_seconds", F.col("slowest.run_id").alias("longest_run_id"))
    )


def parse_run_logs(run_logs: DataFrame) -> DataFrame:
    """Split each distinct (run_id, line_no) line into time, logger, level and message."""
    line = F.col("line")
    parts = [F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, 5)]
    matched = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    logged_at = _logged_at(line)
    ok = matched & logged_at.isNotNull()
    return (
        run_logs.select("run_id", "line_no", "line")
        .dropDuplicates(["run_id", "line_no"])
        .select(
            "run_id",
            "line_no",
            F.when(ok, logged_at).alias("logged_at"),
            F.when(ok, parts[1]).alias("logger"),
            F.when(ok, parts[2]).alias("level"),
            F.when(ok, parts[3]).otherwise(line).alias("message"),
        )
    )


WORD_SPACE = r"[ \t\r\n]+"
VALUE = "<*>"


def log_error_patterns(run_logs: DataFrame, min_values: int = 5, markers=DIGEST_MARKERS) -> DataFrame:
    """Error messages of all runs by the pattern they share, with their number and first occurrence.

    Words with a digit are values. So is a word where at least ``min_values``
    different ones occur in otherwise equal messages. Which places these are is
    found from hashes: each message has one hash over all its words, and taking a
    word's own hash out of it leaves what must agree in all other places.
    """
    lines = parse_run_logs(run_logs.where(_digest_filter(markers)))
    words = F.filter(F.split("message", WORD_SPACE), lambda w: w != "")
    form = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), VALUE).otherwise(w))
    in_run = lines.groupBy(form.alias("form"), "run_id").agg(F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("first"))

    forms = in_run.select("form").distinct()
    hashed = lambda seed: F.transform("form", lambda w, i: F.xxhash64(F.lit(seed), i, w))
    hashes = [hashed(1), hashed(2)]
    whole = [F.aggregate(h, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b)) for h in hashes]
    others = F.transform("form", lambda w, i: F.struct(i.alias("place"), *(t.bitwiseXOR(h[i]).alias(f"rest{k}") for k, (t, h) in enumerate(zip(whole, hashes)))))
    places = forms.select("form", F.size("form").alias("length"), F.explode(others).alias("at")).select("form", "length", "at.*")
    alike = ["length", "place", "rest0", "rest1"]
    varied = places.groupBy(*alike).agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= min_values)
    open_places = places.join(varied, alike).groupBy("form").agg(F.collect_set("place").alias("open"))

    known = in_run.join(open_places, "form", "left")
    pattern = F.transform("form", lambda w, i: F.when(F.array_contains("open", i), VALUE).otherwise(w))
    runs = known.groupBy(F.array_join(pattern, " ").alias("pattern"), "run_id").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    earliest = F.min(F.struct(F.col("first").isNull().alias("unknown"), "first", "run_id"))
    return runs.groupBy("pattern").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_runs"), earliest.alias("e")).select(
        "pattern", "n_lines", "n_runs", F.col("e.first").alias("first_seen"), F.col("e.run_id").alias("first_run_id")
    )
