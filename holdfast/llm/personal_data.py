"""Personal data in texts, by built-in functions only.

Patterns with checks (``RULES``) find plain e-mail addresses, IP addresses, card
and phone numbers. Looser generators (``GENERATORS``) also propose numbers in
local formats and credentials, most of which are harmless. Boosted trees score
those from their format and the words around them, and a threshold per kind,
calibrated on examples that the trees have not seen, selects what to redact.

Spans count characters. Everything happens within a row, so texts are neither
shuffled nor joined.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: A credential word that ends there: not "secretary", but "secretKey" and "SECRET_KEY".
_CREDENTIAL = "(?i:password|passwd|pwd|secret|token|api[_-]{0,2}key)(?![a-z]|(?<=[A-Z])[A-Z])"
#: Whatever is assigned to a name with a credential word, up to white space or a quote.
_ASSIGNED = (
    rf"(?<![A-Za-z0-9+/_:=-])[A-Za-z0-9+/_:=-]*?{_CREDENTIAL}[A-Za-z0-9_-]{{0,20}}+"
    r"(?:[\"']?\x20{0,2}[:=]|\x20is:?(?=\x20))\x20{0,2}[\"']?[^\s\"']*[^\s\"'.,:;)]"
)
#: Long runs with a digit, whole, and the name before them.
_KEY = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+(?:[:=]\x20?[A-Za-z+/_-]*+)?[0-9])"
    r"(?:[A-Za-z0-9_-]{1,20}[:=]\x20?)?[A-Za-z0-9+/_-]{12,}+"
)

#: Patterns of the plain kinds. A match starts where a run of its characters or
#: the text after the last match starts, so long runs are read once.
RULES = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9]|[\x20-][0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Patterns of the kinds that the trees decide on.
GENERATORS = {
    "number": r"(?:\G|(?<![0-9]))\(?[0-9](?:[0-9]|[\x20()./-]{1,2}[0-9]){6,}+",
    "secret": rf"{_ASSIGNED}|{_KEY}",
}
KINDS = [*RULES, *GENERATORS]

#: What every span of a kind contains. Texts without it are read by this quick pattern alone.
NEEDED = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){11}",
    "phone": r"\+[0-9]",
    "number": r"[0-9](?:[\x20()./-]{0,2}[0-9]){6}",
    "secret": f"[0-9]|{_CREDENTIAL}",
}

#: Characters before a span that count as its context.
CONTEXT = 24
CONTACT = r"(?i)\b(phone|tel|telephone|telefon|tfno|call|mobile|mobil|cell|fax|reach|contact|ruf|appel|ssn|social security)"
RECORD = r"(?i)\b(invoice|order|version|page|pages|isbn|total|since|until|date|item|no|nr|number|table|figure|population|about|doi|commit|revision|checksum|hash)\b"
CREDENTIAL = rf"{_CREDENTIAL}|AKIA"
#: A value that is named in a sentence, and one that only counts something.
SPOKEN = r"\x20is:?\x20"
COUNT = r"[:=]\x20*[\"']?[0-9]{1,6}$"

#: Made-up examples for training: kind, label, words before, format. ``#`` stands for a
#: random digit, ``@`` for a letter or digit, ``_`` for a lower-case letter, ``~`` for a hex digit.
EXAMPLES = [
    (
        *("number", 1),
        ["call ", "phone: ", "tel. ", "mobile ", "fax ", "reach me at ", "contact ", "____ __ "],
        ["(###) ###-####", "###-###-####", "### ### ####", "0### ######", "0## ### ## ##", "###.###.####"],
    ),
    ("number", 1, ["ssn ", "SSN: ", "social security "], ["###-##-####"]),
    (
        *("number", 0),
        ["invoice ", "order ", "version ", "pages ", "isbn ", "total ", "since ", "____ __ "],
        ["20##-##-##", "##/##/20##", "########", "978-#-##-######-#", "#.##.####", "#### - ####", "#######.##"],
    ),
    ("number", 0, ["population ", "about ", "total "], ["## ### ###", "# ### ###", "### ### ###", "########"]),
    ("number", 0, ["see ", "doi ", "____ "], ["10.####/###", "10.####/#######.#######"]),
    (
        *("secret", 1),
        ["", "____ ", "use ", "login "],
        [
            *("password=@@@@@@@@@@@@@@@@", "api_key: @@@@@@@@@@@@@@@@@@@@", "AKIA@@@@@@@@@@@@@@@@", "token=@@@@@@@@@@@@@@"),
            *("password=______#", "passwd: ________", "pwd=____", "secret=_________________________"),
            *("password=_", "a=b&token=_", "api-key = _", "token=_______"),
        ],
    ),
    ("secret", 1, ["the ", "____ "], ["password is ______#", "password is ____#____#", "password is _#@@@@@", "token is @@@@#@@@@@@@@@@@@@"]),
    (
        *("secret", 0),
        ["", "____ ", "the ", "und "],
        ["____-20##-________", "________0####", "____/____/##/_____", "image_000###_____", "________________#", "##-____-_______"],
    ),
    ("secret", 0, ["", "____ ", "set "], ["max_token=####", "token_count: ###", "token: #", "secret_length=##", "token=#####"]),
    ("secret", 0, ["", "the ", "____ "], ["password is ________", "secret is _____", "token is _______", "password is __"]),
    ("secret", 0, ["commit ", "revision ", "checksum ", "hash "], ["~" * 12 + "#~~~", "~" * 39 + "#", "~" * 63 + "#"]),
    ("secret", 0, ["doi 10.", "doi:10.", "doi.org/10."], ["####/_#####-0##-####-#", "####/_______", "####/########"]),
]
FEATURES = (
    "kind length digits letters uppers separators luhn contact record credential mixed groups date grouped spoken count".split()
)


def find_spans(text: Column, pattern: str, needed: str) -> Column:
    """Matches of ``pattern`` in order: start, end, span and before.

    Texts in which the pattern ``needed`` does not occur have none.

    Matches and the gaps between them alternate, so running sums of their
    lengths are the places. Sums run over blocks of 256 matches, as appending
    to one long array would copy it each time.
    """
    gaps, spans = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        gaps,
        spans,
        lambda gap, span: F.struct(
            F.length(gap).alias("skip"), span.alias("span"), F.right(gap, F.lit(CONTEXT)).alias("before")
        ),
    )
    parts = F.filter(parts, lambda part: part["span"].isNotNull())
    row = "struct<start:int,end:int,span:string,before:string>"

    def place(total: Column, part: Column) -> Column:
        start = total["end"] + part["skip"]
        end = start + F.length(part["span"])
        found = F.struct(start.alias("start"), end.alias("end"), part["span"], part["before"])
        return F.struct(end.alias("end"), F.concat(total["found"], F.array(found.cast(row))).alias("found"))

    def block(total: Column, parts: Column) -> Column:
        start = F.struct(total["end"].alias("end"), F.array().cast(f"array<{row}>").alias("found"))
        own = F.aggregate(parts, start, place)
        return F.struct(own["end"].alias("end"), F.concat(total["found"], F.array(own["found"])).alias("found"))

    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(parts) - 1, F.lit(0)), F.lit(256)), lambda i: F.slice(parts, i + 1, 256)
    )
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{row}>>").alias("found"))
    placed = F.aggregate(blocks, start, block, lambda total: F.flatten(total["found"]))
    return F.when(F.rlike(text, F.lit(needed)) & (F.size(spans) > 0), placed).otherwise(F.array().cast(f"array<{row}>"))


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def is_valid(kind: str, span: Column) -> Column:
    """Whether a match of a plain kind passes the kind's check."""
    count = F.length(digits(span))
    if kind == "ip":
        return F.rlike(span, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "card":
        return (count >= 12) & (count <= 19) & F.call_function("luhn_check", digits(span))
    if kind == "phone":
        return (count >= 9) & (count <= 15)
    return F.lit(True)


def features(kind: Column, span: Column, before: Column) -> Column:
    """What the trees see of a candidate, in the order of ``FEATURES``."""
    number = lambda pattern: F.length(F.regexp_replace(span, pattern, ""))
    matches = lambda text, pattern: F.rlike(text, F.lit(pattern)).cast("double")
    values = [
        (kind == "secret").cast("double"),
        F.length(span),
        number("[^0-9]"),
        number("[^A-Za-z]"),
        number("[^A-Z]"),
        number("[A-Za-z0-9]"),
        F.call_function("luhn_check", digits(span)).cast("double"),
        matches(before, CONTACT),
        matches(before, RECORD),
        matches(span, CREDENTIAL),
        matches(span, "[A-Za-z][0-9]+[A-Za-z]"),
        F.size(F.split(span, "[^0-9]+")),
        matches(span, r"^(?:(?:19|20)[0-9]{2}[-./][0-9]{2}[-./][0-9]{2}|[0-9]{1,2}[-./][0-9]{1,2}[-./](?:19|20)[0-9]{2})"),
        matches(span, r"^\(?0?[0-9]{2,3}\)?[ .-][0-9]{3}"),
        matches(span, SPOKEN),
        matches(span, COUNT),
    ]
    return F.array(*(value.cast("double") for value in values))


def training_examples(spark: SparkSession, rows: int) -> DataFrame:
    """``rows`` examples (kind, label, span, before, fold) from ``EXAMPLES``."""
    groups = F.array(
        *(
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(label).alias("label"),
                F.array(*map(F.lit, words)).alias("words"),
                F.array(*map(F.lit, formats)).alias("formats"),
            )
            for kind, label, words, formats in EXAMPLES
        )
    )
    draw = lambda seed, size: F.pmod(F.xxhash64("id", *seed), size).cast("int")
    letters = "ghijklmnopqrstuvwxyzabcdef0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def fill(pattern: Column, seed: int) -> Column:
        def sign(c: Column, i: Column) -> Column:
            pick = lambda first, size: F.substring(F.lit(letters), draw((i, F.lit(seed)), F.lit(size)) + first, F.lit(1))
            drawn = F.when(c == "#", pick(27, 10)).when(c == "@", pick(1, 62)).when(c == "_", pick(1, 26))
            return drawn.when(c == "~", pick(21, 16)).otherwise(c)

        return F.array_join(F.transform(F.split(pattern, ""), sign), "")

    chosen = spark.range(0, rows, 1, 1).withColumn("group", groups[F.pmod("id", F.lit(len(EXAMPLES))).cast("int")])
    pick = lambda name, seed: F.col(f"group.{name}")[draw((F.lit(seed),), F.size(f"group.{name}"))]
    return chosen.select(
        "group.kind",
        "group.label",
        fill(pick("formats", 1), 2).alias("span"),
        fill(pick("words", 3), 4).alias("before"),
        F.pmod(F.xxhash64("id"), F.lit(4)).alias("fold"),
    )


def tree_column(lines: list[str], values: Column) -> Column:
    """A printed decision tree as an expression over the feature array ``values``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[1]))
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_column(lines, values)
    lines.pop(0)
    high = tree_column(lines, values)
    return F.when(values[int(feature)] <= float(threshold), low).otherwise(high)


class CandidateModel:
    """Boosted trees over candidates, and each kind's threshold.

    A quarter of the examples calibrates: a kind's threshold is the lowest score
    from which on at least ``precision`` of its examples are personal data.
    """

    def __init__(self, spark: SparkSession, rows: int = 4000, trees: int = 20, precision: float = 0.98):
        examples = training_examples(spark, rows).withColumn("values", features(F.col("kind"), F.col("span"), F.col("before")))
        examples = examples.withColumn("features", array_to_vector("values"))
        boosting = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, seed=1)
        model = boosting.fit(examples.where("fold > 0"))
        self.trees = [tree.toDebugString.splitlines()[1:] for tree in model.trees]
        self.weights = list(model.treeWeights)
        seen = model.transform(examples.where("fold = 0"))
        seen = seen.select("kind", "label", (vector_to_array("rawPrediction")[1] / 2).alias("score"))
        self.thresholds = {kind: float("inf") for kind in GENERATORS}
        right = dict.fromkeys(GENERATORS, 0)
        total = dict.fromkeys(GENERATORS, 0)
        for kind, label, score in seen.orderBy(F.desc("score"), "label").collect():  # rows / 4 at most
            right[kind] += label
            total[kind] += 1
            if right[kind] >= precision * total[kind]:
                self.thresholds[kind] = score

    def accepts(self, kind: str, span: Column, before: Column) -> Column:
        """Whether a candidate's score reaches its kind's threshold."""
        values = features(F.lit(kind), span, before)
        scores = [F.lit(w) * tree_column(list(tree), values) for w, tree in zip(self.weights, self.trees)]
        return reduce(Column.__add__, scores) >= self.thresholds[kind] - 1e-9


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then by kind as listed."""
    texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(texts, ",")


def find_personal_data(docs: DataFrame, model: CandidateModel | None = None) -> DataFrame:
    """``docs`` as column ``doc`` with columns ``base`` and ``spans``.

    ``base`` are the plain kinds' matches that pass their checks, ``spans`` those
    and the selected candidates that lie apart from them; both are arrays of
    (start, rank, end, kind) in order. Null texts are empty and have none.
    """
    model = model or CandidateModel(docs.sparkSession)
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    patterns = RULES | GENERATORS
    rows = rows.select("doc", *(find_spans(text, pattern, NEEDED[kind]).alias(kind) for kind, pattern in patterns.items()))

    def chosen(kind: str) -> Column:
        if kind in RULES:
            own = F.filter(kind, lambda s: is_valid(kind, s["span"]))
        else:
            own = F.filter(kind, lambda s: model.accepts(kind, s["span"], s["before"]))
        rank = F.lit(KINDS.index(kind))
        return F.transform(
            own,
            lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")),
        )

    rows = rows.select("doc", *(chosen(kind).alias(kind) for kind in KINDS))
    rows = rows.select("doc", F.array_sort(F.concat(*RULES)).alias("base"), F.concat(*GENERATORS).alias("more"))
    apart = F.filter(
        "more", lambda s: ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    )
    return rows.select("doc", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def redact(found: DataFrame) -> DataFrame:
    """The documents of ``find_personal_data`` with ``<kind>`` in place of each span.

    Of overlapping spans, the first names the kind and all characters go.
    """
    text = F.col("doc.text")

    def replace(done: Column, s: Column) -> Column:
        size = F.greatest(s["start"] - done["end"], F.lit(0))
        mark = F.when(s["start"] >= done["end"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        new = F.concat(done["text"], F.substring(text, done["end"] + 1, size), mark)
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), new.alias("text"))

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    clean = F.aggregate(
        "spans", start, replace, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))
    )
    names = found.schema["doc"].dataType.names
    return found.select(*((clean if name == "text" else F.col("doc")[name]).alias(name) for name in names))
