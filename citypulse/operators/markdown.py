"""Jobs over the markdown of briefs and lessons: read fields back, split, repair, sanitise.

Everything is written with built-in string, regex and higher-order array functions, so each
document is handled inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import blank_to_empty, collapse_ws, split_lines, strip_ws

EXCERPT_CHARS = 280
DEFAULT_INFLUENCE = 0.5
DEFAULT_CONFIDENCE = "medium"
# A "- key: value" bullet line.
BULLET_LINE = r"(?s)^- ([^:]+):(.*)$"
# The first line of a brief names its city and date.
TITLE_PATTERN = r"Root-cause brief: City ([0-9]+), ([0-9]{4}-[0-9]{2}-[0-9]{2})"

# Mis-decoded character sequences and their repairs, applied in this order; afterwards every
# remaining "Â" is removed.
MOJIBAKE_REPAIRS = (
    ("â€”", "—"),
    ("â€™", "’"),
    ("â€œ", "“"),
    ("â€\u009d", "”"),
    ("Ã©", "é"),
)
STRAY_CHAR = "Â"

# Phrases that must not appear in generated markdown (case-sensitive), in reporting order.
FORBIDDEN_PHRASES = ("unit sales", "units", "revenue", "$", " tier", "â", "Â", "Ã")

# A currency amount: a dollar or yuan sign, optional white space, a number with optional commas
# and decimals, and an optional K or M that ends the word.
AMOUNT_PATTERN = r"[$¥]\s*([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?:([KkMm])\b)?"
MONEY_WORDS = r"(?iU)\b(?:revenue|profit|margin)\b"
NEUTRAL_WORDING = "sales amount"


def bullets(markdown: Column) -> Column:
    """Array of (key, value) for every '- key: value' line, in order; empty values skipped."""
    lines = split_lines(blank_to_empty(markdown))
    pairs = F.transform(lines, lambda ln: F.struct(
        F.lower(strip_ws(F.regexp_extract(ln, BULLET_LINE, 1))).alias("key"),
        strip_ws(F.regexp_extract(ln, BULLET_LINE, 2)).alias("value")))
    return F.filter(pairs, lambda p: (p["key"] != "") & (p["value"] != ""))


def bullet_value(pairs: Column, key: str) -> Column:
    """Value of the first bullet named ``key``, null if there is none."""
    return F.try_element_at(F.filter(pairs, lambda p: p["key"] == key), F.lit(1))["value"]


def extract_fields(current: DataFrame) -> DataFrame:
    """Assessment bullets and a whitespace-collapsed excerpt of each current outcome."""
    b = bullets(F.col("brief_markdown"))
    return current.select(
        "run_id",
        bullet_value(b, "headline").alias("headline"),
        bullet_value(b, "signal_label").alias("signal_label"),
        F.coalesce(bullet_value(b, "confidence"), F.lit(DEFAULT_CONFIDENCE)).alias("confidence"),
        bullet_value(b, "owner_function").alias("owner_function"),
        bullet_value(b, "urgency").alias("urgency"),
        F.substring(collapse_ws(blank_to_empty(F.col("brief_markdown"))), 1, EXCERPT_CHARS)
        .alias("excerpt"))


def extract_lessons(lessons: DataFrame) -> DataFrame:
    """Bullet lines of each lesson note as items, with the default influence score."""
    lines = split_lines(blank_to_empty(F.col("content")))
    marked = F.filter(F.transform(lines, strip_ws), lambda ln: ln.startswith("-"))
    items = F.filter(F.transform(marked, lambda ln: strip_ws(F.substring(ln, 2, 1 << 30))),
                     lambda t: t != "")
    return lessons.select("run_id", items.alias("items"),
                          F.size(items).alias("item_count"),
                          F.lit(DEFAULT_INFLUENCE).alias("influence_score"))


def split_sections(current: DataFrame) -> DataFrame:
    """One row per '## ' section of each current outcome, with city and date of the title."""
    lines = split_lines(blank_to_empty(F.col("brief_markdown")))
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(lines), F.lit(1))),
                      lambda i: F.coalesce(F.try_element_at(lines, i), F.lit("")).startswith("## "))
    bounds = F.transform(starts, lambda s, k: F.struct(
        s.alias("start"),
        F.coalesce(F.try_element_at(starts, k + 2), F.size(lines) + 1).alias("stop")))
    sections = F.transform(bounds, lambda b: F.struct(
        strip_ws(F.substring(F.try_element_at(lines, b["start"]), 4, 1 << 30)).alias("heading"),
        strip_ws(F.array_join(F.slice(lines, b["start"] + 1,
                                      F.greatest(b["stop"] - b["start"] - 1, F.lit(0))), "\n"))
        .alias("body")))
    first = F.try_element_at(lines, F.lit(1))
    city = F.regexp_extract(first, TITLE_PATTERN, 1)
    day = F.regexp_extract(first, TITLE_PATTERN, 2)
    return (current.select(
        "run_id",
        F.when(city != "", city.try_cast("long")).alias("title_city"),
        F.when(day != "", F.try_to_date(day, "yyyy-MM-dd")).alias("title_dt"),
        F.posexplode(sections).alias("pos", "s"))
        .select("run_id", (F.col("pos") + 1).cast("int").alias("position"),
                F.col("s.heading").alias("heading"), F.col("s.body").alias("body"),
                "title_city", "title_dt"))


def repair(text: Column) -> Column:
    """Fix mis-decoded characters, then line ends, trailing spaces and runs of blank lines."""
    out = text
    for bad, good in MOJIBAKE_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    out = F.replace(out, F.lit(STRAY_CHAR), F.lit(""))
    out = F.regexp_replace(out, r"\r\n?", "\n")
    out = F.regexp_replace(out, r"(?md) +$", "")
    return F.regexp_replace(out, r"\n{3,}", "\n\n")


def repair_text(current: DataFrame) -> DataFrame:
    text = repair(F.col("brief_markdown"))
    return current.select("run_id", text.alias("text"),
                          (text != F.col("brief_markdown")).alias("changed"))


def _plain_number(digits: Column, suffix: Column) -> Column:
    """``digits`` without commas, times 1,000 for K or 1,000,000 for M.

    The decimal point is moved in the text, which is exact for any number of digits.
    """
    parts = F.split(F.replace(digits, F.lit(","), F.lit("")), r"\.")
    decimals = F.coalesce(F.get(parts, F.lit(1)), F.lit(""))
    places = F.when(F.upper(suffix) == "K", 3).when(F.upper(suffix) == "M", 6).otherwise(0)
    moved = F.rpad(F.substring(decimals, F.lit(1), places), places, F.lit("0"))
    whole = F.regexp_replace(F.concat(F.get(parts, F.lit(0)), moved), r"^0+(?=\d)", "")
    rest = F.regexp_replace(F.substring(decimals, places + 1, F.length(decimals)), "0+$", "")
    return F.concat(whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit("")))


def sanitize(text: Column) -> Column:
    """Currency amounts become plain numbers with ' sales amount'; money words become
    'sales amount'."""
    pieces = F.split(text, AMOUNT_PATTERN, -1)
    found = F.regexp_extract_all(text, F.lit(AMOUNT_PATTERN), 0)
    replaced = F.transform(found, lambda m: F.coalesce(
        F.concat(_plain_number(F.regexp_extract(m, AMOUNT_PATTERN, 1),
                               F.regexp_extract(m, AMOUNT_PATTERN, 2)),
                 F.lit(" " + NEUTRAL_WORDING)),
        m))
    rebuilt = F.array_join(F.zip_with(pieces, F.concat(replaced, F.array(F.lit(""))),
                                      lambda p, r: F.concat(p, F.coalesce(r, F.lit("")))), "")
    return F.regexp_replace(rebuilt, MONEY_WORDS, NEUTRAL_WORDING)


def sanitize_terms(current: DataFrame) -> DataFrame:
    return current.select(
        "run_id", sanitize(blank_to_empty(F.col("brief.most_likely_explanation"))).alias("text"))


def language_issues(current: DataFrame) -> DataFrame:
    """Which forbidden phrases occur in each current outcome's markdown, in list order."""
    phrases = F.array(*[F.lit(p) for p in FORBIDDEN_PHRASES])
    md = blank_to_empty(F.col("brief_markdown"))
    return current.select("run_id", F.filter(phrases, lambda p: F.contains(md, p)).alias("issues"))


def _section(title: str, body: Column) -> Column:
    """'## title' and its body, or null when the body is blank."""
    return F.when(strip_ws(blank_to_empty(body)) != "", F.concat(F.lit(f"## {title}\n"), body))


def _bullet_list(items: Column) -> Column:
    kept = F.filter(F.coalesce(items, F.array().cast("array<string>")),
                    lambda x: strip_ws(blank_to_empty(x)) != "")
    return F.when(F.size(kept) > 0, F.array_join(F.transform(kept, lambda x: F.concat(
        F.lit("- "), x)), "\n"))


def render_brief(city: Column, dt: Column, label: Column, brief: Column) -> Column:
    """Markdown of a brief: title, assessment bullets, then each non-empty section."""
    plan = brief["monitoring_plan"]
    assessment = F.concat_ws("\n",
                             F.concat(F.lit("- signal_label: "), label),
                             F.concat(F.lit("- confidence: "), brief["confidence"]),
                             F.concat(F.lit("- owner_function: "), brief["owner_function"]),
                             F.concat(F.lit("- urgency: "), brief["urgency"]))
    monitoring = F.concat_ws("\n",
                             _bullet_list(plan["metrics_to_watch"]),
                             F.concat(F.lit("- review_horizon: "), plan["review_horizon"]),
                             F.concat(F.lit("- escalation_trigger: "),
                                      plan["escalation_trigger"]))
    parts = [
        F.format_string("# Root-cause brief: City %d, %s", city, F.date_format(dt, "yyyy-MM-dd")),
        _section("Executive summary", brief["headline"]),
        _section("Assessment", assessment),
        _section("Situation", brief["situation"]),
        _section("Business impact", brief["business_impact"]),
        _section("Most likely explanation", brief["most_likely_explanation"]),
        _section("Evidence", _bullet_list(brief["evidence_summary"])),
        _section("Recommended action", brief["recommended_action"]),
        _section("Alternatives", _bullet_list(brief["alternatives"])),
        _section("Expected benefit", brief["expected_benefit"]),
        _section("Monitoring", monitoring),
        _section("Unknowns", _bullet_list(brief["unknowns"])),
        _section("Caveats", _bullet_list(brief["caveats"])),
    ]
    return F.concat_ws("\n\n", *parts)


def render_briefs(current: DataFrame) -> DataFrame:
    """Markdown for each current outcome's brief, leaving out empty optional parts."""
    return current.select("run_id", "city_id", "dt",
                          render_brief(F.col("city_id"), F.col("dt"), F.col("signal_label"),
                                       F.col("brief")).alias("markdown"))
