"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
# Characters of an IBAN by country. A code that is not listed may have any length.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs in one piece or in groups of four, each as long as its country's are, whatever follows."""
    forms = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        tail = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}+(?:\x20?[A-Z0-9]{{1,3}})?+")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    The pattern's repetitions are possessive and it starts only where a run of its characters does
    (or where the last match ended), so a search takes time in proportion to the text.
    """

    name: str
    pattern: str
    context: str  # words nearby that speak for this kind
    score: float  # without such words


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write|reach", 0.9),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|server|host|login", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|credit|debit|visa|master|pay", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax|whatsapp", 0.7),
    Kind("iban", _iban_pattern(), "iban|bank|account|transfer", 0.9),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 when read as a number modulo 97."""
    turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char.between("0", "9"), rest * 10 + char.cast("int")).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":

        def small(part: Column) -> Column:
            value = F.ltrim(part, F.lit("0"))
            return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(0)) <= 255)

        return F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(kind: Kind, rank: int, gaps: Column, found: Column) -> Column:
    """Confirmed spans from the texts between the matches and the matches themselves."""
    span = "struct<start:int,rank:int,end:int,kind:string,text:string,score:double>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, i: Column) -> Column:
        gap, match = F.get(gaps, i), F.get(found, i)
        start = done["at"] + F.length(gap)
        near = F.lower(F.concat_ws(" ", F.right(gap, F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))))
        score = F.when(near.rlike(kind.context), (kind.score + 1) / 2).otherwise(kind.score)
        one = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
            F.lit(kind.name).alias("kind"), match.alias("text"), score.alias("score"),
        ).cast(span)
        return F.struct(
            (start + F.length(match)).alias("at"),
            F.when(_confirmed(kind.name, match), F.array_append(done["spans"], one)).otherwise(done["spans"]).alias("spans"),
        )

    return F.when(
        F.size(gaps) > 1, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), nothing, add, lambda done: done["spans"])
    ).otherwise(nothing["spans"])


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """doc_id and the array ``spans`` of all personal data found in the whole text.

    A span has start and end (in characters, end exclusive), kind, text and score. Matches of one
    kind are the leftmost ones that do not overlap; a match that fails its checksum or range is
    dropped without another try inside it. Spans of different kinds may overlap. They are sorted by
    start, then in the order of ``kinds``. A text that is null, empty or clean has an empty array;
    repeated rows are all kept; other columns are not read. No row moves between tasks.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.select("doc_id", text.alias("text"))
    for kind in kinds:
        out = out.withColumn(f"gaps_{kind.name}", F.split("text", kind.pattern, -1))
    for kind in kinds:
        out = out.withColumn(
            f"found_{kind.name}",
            F.when(F.size(f"gaps_{kind.name}") > 1, F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))),
        )
    spans = [_spans(k, i, F.col(f"gaps_{k.name}"), F.col(f"found_{k.name}")) for i, k in enumerate(kinds)]
    return out.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists all confirmed spans as kind:start:end; ``base_sha256`` is the digest of that
    list without IBANs.
    """
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    basic = of_kinds(*BASE_KINDS)
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(basic).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: F.round(s["score"], 2)).alias("scores"),
    )
