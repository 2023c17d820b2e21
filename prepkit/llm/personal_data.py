"""Finding personal data in whole texts: e-mail addresses, IP addresses, card and phone numbers.

Two kinds of patterns propose spans. The strict ones have checks of their own (octets up to 255,
the card checksum, plausible digit counts), and what passes them is always reported. The wide
ones take anything that might be such data in another form, such as a phone number without its
country code or an address written as "name (at) host". Boosted trees score the wide spans by
their format and by the text around them. They learn from all wide spans of the same corpus that
have a label; spans with equal features are counted, so few rows are left to learn from. Those that overlap a strict span of their own kind are examples of personal data;
a phone number with a country code serves as an example in its national forms, since only numbers
without one are left to find. Spans that are certainly something else are examples of other data:
cards, IP addresses, digits too many or too few for a phone number, dates and amounts. All other
spans have no label. Handles, whose host has no dot, are examples of what is no e-mail address. The
threshold of each kind is the lowest score at which ``TARGET_PRECISION`` of its labelled spans are
right, counted over the quarter of them that the trees do not learn from. Spans without a label above it that overlap no strict span are added.

A run of numbers that fails its check as a whole may still hold cards or IP addresses next to other
numbers. Every part of it that starts and ends with a whole number is checked, and from the left,
the longest parts that pass are added.

Everything runs as DataFrame operations. Positions count code points, ends are exclusive.

Defined results: a null or empty text has no spans; repeated rows are reported each on its own;
an empty table gives an empty table; without examples of both classes nothing is added.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.session import save_table
from prepkit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# A name, a host with a dot; four dotted numbers; digits with single separators; + and digits.
# Possessive repeats and the look-behinds keep a search linear in texts without a break.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,64}+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]{1,64}+){0,8}+",
    "phone": r"(?<![\p{L}\p{N}])[+(]?[0-9](?:[ ().\-/]{0,3}+[0-9]){6,40}+(?![\p{L}\p{N}])",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){4,}+",
}
# Dates, decimals and amounts in thousands, and book numbers.
OTHER_NUMBERS = r"^(?:(?:1[89]|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9](?![0-9]).*|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:1[89]|20)[0-9]{2}(?![0-9]).*" \
                r"|[0-9]+\.[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+|97[89][ -][0-9 -]+)$"
HANDLE = r"(?:@|at[)\]]) ?[A-Za-z0-9-]+$"
MOST_PHONE_DIGITS = 15
PART_CHARS = {"card": (12, 37), "ip": (7, 15)}  # the shortest and the longest form
CONTEXT = 24
TARGET_PRECISION = 0.95
CUES = {"email": r"(?i)mail|contact|write", "phone": r"(?i)phone|call|tel|fax|mobile|contact|auf|au "}


def matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Array of (kind, strict, nth, gap, value, before, after) for every match of a pattern, where
    ``gap`` is the number of characters since the match before."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                     F.split(text, pattern, -1).alias("gaps"))
    return F.flatten(F.transform(F.array(found), lambda x: F.transform(x["values"], lambda value, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("nth"),
        F.length(F.get(x["gaps"], i)).alias("gap"), value.alias("value"),
        F.right(F.get(x["gaps"], i), F.lit(CONTEXT)).alias("before"),
        F.left(F.get(x["gaps"], i + 1), F.lit(CONTEXT)).alias("after")))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The card checksum: every second digit from the right counts double, less 9 above 9."""
    def worth(digit, i):
        digit = F.coalesce(digit.try_cast("int"), F.lit(0))  # no digits at all give one empty text
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(number), ""), worth), F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_check(kind: Column, value: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    count = F.length(digits(value))
    return F.when(kind == "ip", F.forall(octets, lambda o: (F.length(o) <= 3) & (F.coalesce(o.try_cast("int"), F.lit(0)) <= 255))) \
        .when(kind == "card", count.between(12, 19) & passes_luhn(digits(value))) \
        .when(kind == "phone", count.between(9, MOST_PHONE_DIGITS)).otherwise(F.lit(True))


def propose_spans(texts: DataFrame) -> DataFrame:
    """(row, kind, strict, start, end, value, before, after) of all spans that any pattern proposes
    in ``texts`` (row, found)."""
    order = Window.partitionBy("row", "kind", "strict").orderBy("nth")
    spans = texts.select("row", F.explode("found").alias("s")).select("row", "s.*")
    return spans.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(order)) \
        .withColumn("start", F.col("end") - F.length("value")).drop("nth", "gap")


def inner_parts(refused: DataFrame) -> DataFrame:
    """Cards and IP addresses inside the spans (row, kind, start, value) whose check failed as a whole."""
    def number_at(i):
        return F.substring("value", i, F.lit(1)).rlike("[0-9]")

    def parts(kind):
        least, most = PART_CHARS[kind]
        shape = STRICT["card"] if kind == "card" else r"[0-9]+(?:\.[0-9]+){3}"

        def longest(i):
            texts = F.transform(F.sequence(F.lit(most), F.lit(least), F.lit(-1)), lambda n: F.struct(
                i.alias("at"), F.substring("value", i, n).alias("text"), number_at(i + n).alias("cut")))
            return F.get(F.filter(texts, lambda p: ~p["cut"] & p["text"].rlike(f"^(?:{shape})$")
                                  & passes_check(F.lit(kind), p["text"])), F.lit(0))

        starts = F.filter(F.sequence(F.lit(1), F.length("value")), lambda i: number_at(i) & ((i == 1) | ~number_at(i - 1)))
        return F.filter(F.transform(starts, longest), lambda p: p.isNotNull())

    none = F.array().cast("array<struct<at:int,text:string>>")

    def apart(taken, part):
        last = F.element_at(taken, -1)
        free = (F.size(taken) == 0) | (part["at"] >= last["at"] + F.length(last["text"]))
        return F.when(free, F.concat(taken, F.array(F.struct(part["at"].alias("at"), part["text"].alias("text"))))).otherwise(taken)

    found = F.when(F.col("kind") == "card", parts("card")).when(F.col("kind") == "ip", parts("ip"))
    return refused.filter(F.col("kind").isin(*PART_CHARS) & (F.length("value") > F.when(F.col("kind") == "card", 13).otherwise(8))) \
        .select("row", "kind", "start", F.explode(F.aggregate(found, none, apart)).alias("part")) \
        .select("row", "kind", (F.col("start") + F.col("part.at") - 1).alias("start"), F.col("part.text").alias("value")) \
        .withColumns({"end": F.col("start") + F.length("value"), "strict": F.lit(False)})


def national_form(number: Column, draw: Column) -> Column:
    """A phone number without its country code: as it is written, or with a zero and no brackets."""
    local = F.regexp_replace(number, r"^\+(?:[0-9]{1,3}(?![0-9])[ .-]*|[0-9]{2})", "")
    return F.when(draw % 2 == 0, local).otherwise(F.concat(F.lit("0"), F.regexp_replace(local, r"^\(?0?|[()]", "")))


def span_features(spans: DataFrame) -> tuple[DataFrame, list[str]]:
    plain = F.regexp_replace(F.regexp_replace("value", r" ?[(\[]at[)\]] ?", "@"), r" ?[(\[]dot[)\]] ?", ".")
    value = F.when(F.col("kind") == "email", plain) \
        .when(F.col("right") & F.startswith("value", F.lit("+")), national_form(F.col("value"), F.xxhash64("start", "row"))) \
        .otherwise(F.col("value"))
    count = F.length(digits(value))
    groups = F.split(F.regexp_replace(value, "^[^0-9]+", ""), "[^0-9]+")
    features = {
        "is_email": F.col("kind") == "email", "n_digits": count, "n_chars": F.length(value),
        "n_groups": F.size(groups), "longest_group": F.array_max(F.transform(groups, F.length)),
        "n_dots": F.length(value) - F.length(F.replace(value, F.lit("."))), "has_at": F.contains(value, F.lit("@")),
        "has_brackets": F.contains(value, F.lit("(")), "luhn": passes_luhn(digits(value)),
        "cue": F.when(F.col("kind") == "email", F.col("before").rlike(CUES["email"]))
        .otherwise(F.col("before").rlike(CUES["phone"])),
        "joined_before": F.col("before").rlike(r"[\p{L}\p{N}_=/#]$"), "joined_after": F.col("after").rlike(r"^[\p{L}\p{N}_=/#]"),
    }
    return spans.withColumns({f"f_{n}": F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in features.items()}), \
        [f"f_{n}" for n in features]


def accept_wide_spans(spans: DataFrame) -> DataFrame:
    """The wide spans that the boosted trees take for personal data. ``right`` is true for spans
    that a strict pattern confirms, false for those that are certainly other data, null for the rest."""
    spans, features = span_features(spans.filter("not strict"))
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    counted = save_table(spans.filter("right is not null").groupBy(
        "kind", *features, F.col("right").cast("double").alias("label"), (F.xxhash64("start", "row") % 4 == 0).alias("aside"))
        .agg(F.count(F.lit(1)).cast("double").alias("n")), "labelled-spans")
    examples = vectors.transform(counted)
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=0, cacheNodeIds=False, weightCol="n")
    if examples.filter("not aside").agg(F.count_distinct("label")).first()[0] < 2:
        return spans.limit(0)
    model = trees.fit(examples.filter("not aside"))

    def scored(rows):
        return model.transform(rows).withColumn("score", vector_to_array("probability")[1])

    threshold, counts = {}, {}
    tried = scored(examples.filter("aside")).groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("r"), F.sum("n").alias("n"))
    for row in sorted(tried.collect(), key=lambda r: -r["score"]):
        right, seen = counts.get(row["kind"], (0, 0))
        counts[row["kind"]] = right, seen = right + row["r"], seen + row["n"]
        if right >= TARGET_PRECISION * seen:
            threshold[row["kind"]] = row["score"]
    enough = [(F.col("kind") == kind) & (F.col("score") >= least) for kind, least in threshold.items()]
    return scored(vectors.transform(spans)).filter(reduce(or_, enough, F.lit(False)))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(rows, spans): ``docs`` without its text and with a number ``row``, and the spans (row, kind,
    start, end, strict, value) found in those rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[F.when(text.rlike("@" if k == "email" else "[0-9]"), matches(text, k, p, True))
                       .otherwise(F.array()) for k, p in STRICT.items()],
                     *[F.when(text.rlike("@|[(\\[]at[)\\]]" if k == "email" else "[0-9]"), matches(text, k, p, False))
                       .otherwise(F.array()) for k, p in WIDE.items()])
    texts = save_table(docs.withColumns({"found": found, "row": F.monotonically_increasing_id()}).drop(text_col), "texts")
    spans = propose_spans(texts).withColumn("valid", ~F.col("strict") | passes_check(F.col("kind"), F.col("value")))
    beside = Window.partitionBy("row")
    before = beside.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = beside.orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)

    def meets(condition):
        return (F.coalesce(F.max(F.when(condition, F.col("end"))).over(before), F.lit(-1)) > F.col("start")) \
            | (F.coalesce(F.min(F.when(condition, F.col("start"))).over(after), F.lit(1 << 62)) < F.col("end"))

    kind, sure, count = F.col("kind"), F.col("strict") & F.col("valid"), F.length(digits(F.col("value")))
    no_phone = F.col("strict") & ~F.col("valid") & (kind == "phone")
    runs = (kind == "card") & ~F.col("valid") | (kind == "ip") & ~F.col("strict")
    spans = spans.withColumns({"meets": meets(sure), "meets_phone": meets(sure & (kind == "phone")), "meets_no_phone": meets(no_phone)})
    other = F.col("meets") | F.col("meets_no_phone") | (count > MOST_PHONE_DIGITS) | F.col("value").rlike(OTHER_NUMBERS)
    right = F.when(kind == "email", F.when(F.col("meets"), True).when(F.col("value").rlike(HANDLE), False)) \
        .when(F.col("meets_phone"), True).when(other, False)
    spans = save_table(spans.withColumns({"run": runs, "right": right}).filter("valid or run")
                       .drop("meets_phone", "meets_no_phone"), "spans")
    columns = ["row", "kind", "start", "end", "strict", "value"]
    runs, spans = spans.filter("run"), spans.filter("not run")
    sure = spans.filter("strict").select(F.col("row").alias("sure_row"), F.col("start").alias("from"), F.col("end").alias("to"))
    parts = inner_parts(runs).join(
        sure, (F.col("sure_row") == F.col("row")) & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to")), "left_anti")
    added = accept_wide_spans(spans).filter("not meets and right is null").select(*columns).unionByName(parts.select(*columns))
    return texts.drop("found"), spans.filter("strict").select(*columns).unionByName(added.select(*columns))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places to redact."""
    rows, spans = find_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    listed = F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "strict")))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = spans.groupBy("row").agg(listed.alias("all"), *[
        F.count_if(F.col("strict") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS])
    none = F.coalesce("all", F.array())
    return rows.join(found, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(F.filter(none, lambda s: s["strict"])), 256).alias("base_sha256"), joined(none).alias("spans"))
