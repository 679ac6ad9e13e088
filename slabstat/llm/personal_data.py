"""Personal data in whole texts, found by strict patterns and by a classifier trained on weak votes.

Strict patterns settle the clear cases.  Looser ones propose more candidates:
numbers with a typing error, spelled-out addresses, phone numbers without a country code,
passwords.  Three kinds of labelers vote on every candidate, by its form, by
lists of known values, and by the words before it.  Expectation-maximisation
estimates from the counts of vote patterns how far each labeler can be trusted,
and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.columns import bind, find_all, text_or_empty
from slabstat.store import Store

KINDS = ("email", "ip", "card", "phone", "secret")
ACCEPT_FROM = 0.5
YES, UNSURE, NO = 1, 0, -1

_LOCAL = "A-Za-z0-9._%+-"
# A match starts where a run of its characters does, or where the last match ended: this spares trying every
# later start in a long run.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9.-]++(?:\x20?[\[(]dot[\])]\x20?[A-Za-z]{2,10})?",
    "phone": r"(?<![0-9A-Za-z.+(-])(?<!\+[0-9]{1,3}[\x20.-])(?:\([0-9]{2,4}\)\x20?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![.-]?[0-9A-Za-z])",
    "secret": r"(?i)(?<![A-Za-z])(?:password|passwd|token|secret|api[_-]?key)[\x20]{0,2}[=:][\x20]{0,2}[\x22']?[A-Za-z0-9/+_-]{8,}+",
}
# Loose matches of this form are as good as no vote on it; all others are held against their kind.
SPELLED = {"email": r"[\[(]dot[\])]", "phone": r"^\(", "secret": ""}
# A text without the mark has no strict match of the kind.
MARKS = {"email": "@", "ip": ".", "phone": "+"}

# Values known to be real for a kind, and those known not to be.
KNOWN = {
    "email": r"(?i)(?:\.|[\[(]dot[\])]\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at|be|ca|mx|br|jp|cn|in|au)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|2[2-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|36|38|6011|65|62|35)",
    "phone": r"^\+?\(?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"(?i)(?=.*[0-9])(?=.*[a-z]).{12}",
}
# Words that announce a kind, and words that announce some other number.
CUES = {
    "email": r"(?i)(?:\b(?:e-?)?mail|contact|write|reach|correo|courriel|kontakt)\W*(?:\w+\W+){0,2}$",
    "ip": r"(?i)(?:\bip|address|host|server|from|client)\W*(?:\w+\W+){0,2}$",
    "card": r"(?i)(?:card|visa|credit|debit|karte|carte|tarjeta|account)\W*(?:\w+\W+){0,2}$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|cell|telefon|t[ée]l[ée]phone)\W*(?:\w+\W+){0,2}$",
    "secret": r"(?i)(?:login|user|credential|export|config)\W*(?:\w+\W+){0,2}$",
}
OTHER_NUMBERS = r"(?i)(?:isbn|issn|doi|version|serial|order|invoice|section|page|part)\W*(?:no\W*|number\W*)?$"

_SPAN = "struct<kind:int,start:bigint,until:bigint,is_strict:boolean,votes:array<int>,traits:array<string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    """What a strict match must also satisfy."""
    n_digits = F.length(_digits(value))
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.left(part(p), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return n_digits.between(16, 19) & F.call_function("luhn_check", _digits(value))
    return n_digits.between(8, 15) if kind == "phone" else F.lit(True)


def _span(kind: str, match: Column, is_strict: Column) -> Column:
    """A candidate with the labelers' votes and the traits that the classifier sees."""
    value = match["value"]
    by_form = F.when(is_strict, YES).otherwise(NO)
    if kind in SPELLED:
        by_form = F.when(~is_strict & F.regexp_like(value, F.lit(SPELLED[kind])), UNSURE).otherwise(by_form)
    by_list = F.when(F.regexp_like(value, F.lit(KNOWN[kind])), YES).otherwise(NO)
    by_context = F.when(F.regexp_like(match["before"], F.lit(CUES[kind])), YES)
    by_context = by_context.when(F.regexp_like(match["before"], F.lit(OTHER_NUMBERS)), NO).otherwise(UNSURE)
    text = lambda name, trait: F.concat(F.lit(f"{kind} {name} "), trait.cast("string"))
    traits = (
        text("digits", F.least(F.length(_digits(value)), F.lit(20))),
        text("marks", F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(8))),
        text("listed", by_list),
        text("cue", by_context),
        text("after", F.regexp_replace(F.regexp_replace(F.right(match["before"], F.lit(1)), r"\p{L}", "a"), r"[^a\s:=\x22(]", "?")),
    )
    parts = {"kind": F.lit(KINDS.index(kind)), "start": match["start"], "until": match["until"], "is_strict": is_strict}
    parts |= {"votes": F.array(by_form, by_list, by_context), "traits": F.array(*traits)}
    return F.struct(*[column.alias(name) for name, column in parts.items()]).cast(_SPAN)


def _strict_spans(text: Column, kind: str) -> Column:
    """Matches that are surely of the kind, and numbers that may be a card with a typing error."""
    checked = F.transform(
        find_all(text, STRICT[kind]),
        lambda m: F.struct(m["start"], m["until"], m["value"], m["before"], _is_valid(kind, m["value"]).alias("is_strict")),
    )
    near_card = lambda m: F.length(_digits(m["value"])).between(13, 19) if kind == "card" else F.lit(False)
    return F.transform(F.filter(checked, lambda m: m["is_strict"] | near_card(m)), lambda m: _span(kind, m, m["is_strict"]))


def _loose_spans(text: Column, kind: str) -> Column:
    return F.transform(find_all(text, LOOSE[kind]), lambda m: _span(kind, m, F.lit(False)))


def candidates(text: Column) -> Column:
    """All strict matches, and looser ones."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = [F.when(F.contains(text, F.lit(MARKS[kind])), _strict_spans(text, kind)).otherwise(none) for kind in MARKS]
    return F.concat(*found, _strict_spans(text, "card"), *[_loose_spans(text, kind) for kind in LOOSE])


def trust_votes(patterns: list[tuple[int, tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, tuple[int, ...]], float]:
    """The probability that candidates are real, by kind and votes, from how often each pattern of votes occurs.

    Every labeler has its own rates of votes for real and for other candidates,
    within each kind; one that abstains says nothing.  Starts from the majority of votes.
    """
    belief = {(kind, votes): min(0.95, max(0.05, 0.5 + sum(votes) / 4)) for kind, votes, _ in patterns}
    for _ in range(rounds):
        updated = {}
        for kind in {kind for kind, _, _ in patterns}:
            own = [(votes, n) for k, votes, n in patterns if k == kind]
            odds = {votes: 0.0 for votes, _ in own}
            for sign in (1, -1):
                weight = {votes: n * (belief[kind, votes] if sign > 0 else 1 - belief[kind, votes]) for votes, n in own}
                total = sum(weight.values())
                for votes in odds:
                    odds[votes] += sign * math.log(total + 1)
                    for i, vote in ((i, vote) for i, vote in enumerate(votes) if vote != UNSURE):
                        same = sum(w for other, w in weight.items() if other[i] == vote)
                        # A rare vote tells little, so that both rates lean to the common one.
                        usual = sum(n for other, n in own if other[i] == vote) / sum(n for _, n in own)
                        odds[votes] += sign * math.log((same + usual) / (total + 1))
            updated |= {(kind, votes): 1 / (1 + math.exp(-max(-30, min(30, value)))) for votes, value in odds.items()}
        belief = updated
    return belief


def _trait_weights(found: DataFrame) -> tuple[dict[str, float], dict[int, float]]:
    """Train the classifier: log-odds of every trait and kind, from candidates weighed by what their votes are worth.

    The votes, kinds and traits are few by construction, so that only counts of
    them reach the driver.
    """
    spans = found.select(F.explode("spans").alias("span")).select("span.*")
    patterns = [(r["kind"], tuple(r["votes"]), r["count"]) for r in spans.groupBy("kind", "votes").count().collect()]
    belief = trust_votes(patterns)
    totals = {kind: [0.5, 0.5] for kind in range(len(KINDS))}
    for kind, votes, n in patterns:
        totals[kind][0] += n * belief[kind, votes]
        totals[kind][1] += n * (1 - belief[kind, votes])
    real: dict[str, list[float]] = {}
    counts = spans.select("kind", "votes", F.explode("traits").alias("trait")).groupBy("kind", "votes", "trait").count()
    kind_of = {}
    for row in counts.collect():
        share, entry = belief[row["kind"], tuple(row["votes"])], real.setdefault(row["trait"], [0.0, 0.0])
        entry[0] += row["count"] * share
        entry[1] += row["count"] * (1 - share)
        kind_of[row["trait"]] = row["kind"]
    weights = {}
    for trait, (a, b) in real.items():
        n_real, n_other = totals[kind_of[trait]]
        usual = (a + b) / (n_real + n_other)  # a rare trait tells little, so both rates lean to the common one
        weights[trait] = math.log((a + usual) / (n_real + 1)) - math.log((b + usual) / (n_other + 1))
    return weights, {kind: math.log(a / b) for kind, (a, b) in totals.items()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs (doc_id, text)``: doc_id, spans.

    A span has its kind (a position in KINDS), start, until (code points, the
    end exclusive) and is_strict.  Strict matches always count, other
    candidates where the classifier accepts them.  Null texts count as empty.
    Other columns are ignored, and repeated rows are searched each.
    """
    store = Store.for_run(docs.sparkSession, "personal-data")
    found = store.stage("candidates", docs.select("doc_id", bind(text_or_empty(), candidates).alias("spans")))
    weights, offsets = _trait_weights(found)
    known = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")
    offset = F.from_json(F.lit(json.dumps({str(k): v for k, v in offsets.items()})), "map<string,double>")
    log_odds = lambda s: F.aggregate(
        s["traits"], F.element_at(offset, s["kind"].cast("string")), lambda total, t: total + F.coalesce(F.element_at(known, t), F.lit(0.0))
    )
    accepted = F.filter("spans", lambda s: s["is_strict"] | (log_odds(s) >= math.log(ACCEPT_FROM / (1 - ACCEPT_FROM))))
    slim = F.transform(accepted, lambda s: F.struct(s["kind"], s["start"], s["until"], s["is_strict"]))
    return found.select("doc_id", F.array_sort(F.array_distinct(slim)).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of strict matches by kind, a digest of them, all spans as text, and their number."""
    name = F.array(*[F.lit(kind) for kind in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["until"])), ",")
    strict = F.filter("spans", lambda s: s["is_strict"])
    count = lambda i: F.size(F.filter(strict, lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return find_personal_data(docs).select(
        "doc_id",
        *[count(i) for i in range(4)],
        F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
