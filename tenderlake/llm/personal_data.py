"""Find personal data and credentials with weakly supervised labelers.

E-mail and IP addresses, payment cards and phone numbers with a country code
have shapes and checks that settle them. Others do not: any long token of
letters and digits may be a credential, and any run of digits a passport, an
account or a local phone number. Several labelers vote on these candidates: a
pattern on their shape, a gazetteer of words said before them, and the context
that assigns them. None is right always, and nobody labelled the corpus.
Expectation-maximisation over the votes estimates how reliable each labeler is
and how likely each candidate is personal; from these probabilities a naive
Bayes classifier learns what such spans look like, and decides on every one.

Everything is made of SQL functions. Votes and features are counted together
in one table that has a bounded number of rows, whatever the input. NULL texts
count as empty, texts may be of any length, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.rows import ROW, carried

#: Patterns of the settled kinds, in the order of their names in results.
#: Possessive loops and the conditions on where a match may start only save
#: time: they don't change what matches.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CREDENTIAL, LOCAL_PHONE, ID_NUMBER = "credential", "local_phone", "id_number"
#: All kinds, in the order of their names in results.
KINDS = (*BASE, CREDENTIAL, LOCAL_PHONE, ID_NUMBER)
#: Words before a phone number.
PHONE_WORDS = ("phone", "telephone", "tel", "telefon", "call", "mobile", "cell", "fax")
#: Words before a secret that people choose, which may have any form.
CHOSEN = ("password", "passwd", "passphrase", "pwd")


class Candidates(NamedTuple):
    """Spans that labelers vote on: their pattern, the words that announce them, and a usual shape."""

    pattern: str
    words: tuple[str, ...]
    shape: str


#: Tokens: at least eight characters with letters and digits, not in an address, or whatever is
#: assigned to a password. Numbers: runs of digits in groups, those of the settled kinds included,
#: so that no part of one becomes a candidate.
CANDIDATES = {
    "token": Candidates(
        r"(?<![A-Za-z0-9_@.-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+(?![@.][A-Za-z0-9])"
        r"|(?<=[:=][\x20\"']{0,2})(?<=(?i:" + "|".join(CHOSEN) + r")[\x20\"']{0,2}[:=][\x20\"']{0,2})[^\s\"',;:=]{4,}+",
        ("token", "secret", "key", "apikey", "auth", "bearer", "credential", "login", "session", "signature", "iban", "passport", "account", "pin", *CHOSEN),
        r"^(?:[0-9a-f]{16,}|[0-9A-F]{16,}|(?=.*[a-z])(?=.*[A-Z]).{16,})$",
    ),
    "number": Candidates(
        r"(?<![A-Za-z0-9_@.+-])\+?\(?[0-9](?:[\x20()/-]{0,2}[0-9]){3,}+(?![@.][A-Za-z0-9]|[A-Za-z_])",
        ("passport", "account", "pin", "ssn", "social security", "insurance", "licence", "license", "tax id", "identity card", "customer", *PHONE_WORDS),
        r"^[^0-9]*(?:[0-9][^0-9]*){7,}$",
    ),
}
#: Characters before a candidate that labelers look at.
CONTEXT = 32
MARK, OTHER = "\u0001", "\u0002"
ROUNDS = 30
#: Parts of a text whose matches are put together at a time.
STRETCH = 400


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first, without overlaps: ``start`` and
    ``end`` in characters, ``match`` and the characters ``before`` it."""
    # Every second part is a match.
    split = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)
    spans = "array<struct<start:int,end:int,match:string,before:string>>"
    none = F.array().cast(spans)

    def found(parts: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            part = F.get(parts, k)
            end = state["at"] + F.length(part)
            before = F.right(F.get(parts, k - 1), F.lit(CONTEXT))
            span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("match"), before.alias("before"))
            return F.struct(end.alias("at"), F.when(k % 2 == 1, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

        # Adding to an array copies it, so long texts are gone through in stretches.
        def stretch(state: Column, first: Column) -> Column:
            places = F.sequence(first, F.least(first + STRETCH, F.size(parts)) - 1)
            joined = lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found"))
            return F.aggregate(places, F.struct(state["at"].alias("at"), none.alias("found")), step, joined)

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("found"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(STRETCH)), begin, stretch)["found"])

    return _let(split, lambda parts: F.when(F.size(parts) > 1, found(parts)).otherwise(none))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit is
    doubled and its own digits are summed."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int")
    return F.aggregate(F.transform(F.split(F.reverse(_digits(match)), ""), doubled), F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m["match"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": lambda m: F.length(_digits(m["match"])).between(14, 19) & _luhn(m["match"]),
    "phone": lambda m: F.length(_digits(m["match"])).between(10, 15),
}


def candidates(text: Column, kind: str) -> Column:
    """The spans of a text that labelers vote on; numbers have 4 to 13 digits and no country code."""
    found = matches(text, CANDIDATES[kind].pattern)
    if kind == "number":
        return F.filter(found, lambda m: ~m["match"].startswith("+") & F.length(_digits(m["match"])).between(4, 13))
    return found


def _announced(token: Column, words: Sequence[str]) -> Column:
    """Whether one of some words comes right before, or with no more than "number is" between."""
    return F.lower(token["before"]).rlike(rf"(?<![a-z])(?:[a-z]+[_-])?(?:{'|'.join(words)})(?:[^a-z]+(?:no|nr|number|is|at)){{0,2}}[^a-z]*$")


def votes(token: Column, kind: str) -> list[Column]:
    """What each labeler says of a candidate, 1 for personal: shape, gazetteer, context."""
    return [
        token["match"].rlike(CANDIDATES[kind].shape).cast("int"),
        _announced(token, CANDIDATES[kind].words).cast("int"),
        F.lower(token["before"]).rlike("(?:[=:#]|\\b(?:no|nr|number|is)\\b\\.?)\\s*[\"']?$").cast("int"),
    ]


def features(token: Column, kind: str) -> list[Column]:
    """What the classifier looks at, each a small number: length, share of digits, letter case and
    signs, last character before, and whether the candidate is announced."""
    match, length = token["match"], F.length(token["match"])
    last = F.right(token["before"], F.lit(1))
    return [
        F.least(F.floor(length / 8), F.lit(6)).cast("int"),
        F.floor(F.length(_digits(match)) * 5 / length).cast("int"),
        match.rlike("[a-z]").cast("int") + 2 * match.rlike("[A-Z]").cast("int") + 4 * match.rlike("[_-]").cast("int"),
        F.when(last.isin("", " ", "\n", "\t"), 0).when(last.isin("'", '"'), 1).when(last.isin("=", ":"), 2).otherwise(3),
        votes(token, kind)[1],
    ]


class Classifier(NamedTuple):
    """Log-odds of personal data: a constant, and one for each value of each feature."""

    kind: str
    constant: float
    odds: list[dict[int, float]]

    def accepts(self, token: Column) -> Column:
        total = F.lit(self.constant)
        for feature, odds in zip(features(token, self.kind), self.odds, strict=True):
            for value, weight in odds.items():
                total = total + F.when(feature == value, weight).otherwise(0.0)
        return total > 0


def _estimated(counts: DataFrame, names: Sequence[str]) -> Column:
    """The probability of personal data given the votes, by expectation-maximisation.

    Labelers are taken to err independently, and at first to be right four
    times in five. There is one entry for each combination of votes, so the
    rounds are a fold over a short array.
    """
    table = counts.groupBy(*names).agg(F.sum("n").alias("n")).agg(F.collect_list(F.struct("n", *names)).alias("table"))

    def chance(state: Column, voted: Column | None = None) -> Column:
        odds = F.log(state["share"] / (1 - state["share"]))
        for v in names:
            vote, p, q = F.col(v) if voted is None else voted[v], state[f"true_{v}"], state[f"false_{v}"]
            odds = odds + F.when(vote == 1, F.log(p / q)).otherwise(F.log((1 - p) / (1 - q)))
        return 1 / (1 + F.exp(-odds))

    def summed(value) -> Column:
        return F.aggregate("table", F.lit(0.0), lambda total, row: total + row["n"] * value(row))

    def improved(state: Column, _: Column) -> Column:
        yes, no = summed(lambda row: chance(state, row)), summed(lambda row: 1 - chance(state, row))
        right = [((summed(lambda row: chance(state, row) * row[v]) + 1) / (yes + 2)).alias(f"true_{v}") for v in names]
        wrong = [((summed(lambda row: (1 - chance(state, row)) * row[v]) + 1) / (no + 2)).alias(f"false_{v}") for v in names]
        return F.struct(((yes + 1) / (yes + no + 2)).alias("share"), *right, *wrong)

    guess = F.struct(F.lit(0.5).alias("share"), *[F.lit(0.8).alias(f"true_{v}") for v in names], *[F.lit(0.2).alias(f"false_{v}") for v in names])
    found = table.select(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), guess, improved).alias("state")).first().state
    return chance({name: F.lit(value) for name, value in found.asDict().items()})


def learn_personal(texts: DataFrame) -> list[Classifier]:
    """Learn from all candidates in a ``text`` column, each kind by itself. A kind without
    candidates has nothing to learn from, and its classifier accepts nothing."""
    token, text = F.col("token"), _clean(F.col("text"))
    voted, looks = [f"vote{k}" for k in range(3)], [f"look{k}" for k in range(5)]

    def named(kind: str) -> Column:
        return F.transform(candidates(text, kind), lambda m: F.struct(F.lit(kind).alias("kind"), m["match"].alias("match"), m["before"].alias("before")))

    found = texts.select(F.explode(F.concat(*map(named, CANDIDATES))).alias("token"))

    def by_kind(columns: Callable[[Column, str], list[Column]]) -> list[Column]:
        first, second = CANDIDATES
        return [F.when(token["kind"] == first, a).otherwise(b) for a, b in zip(columns(token, first), columns(token, second), strict=True)]

    counts = (
        found.select("token.kind", *[c.alias(n) for c, n in zip([*by_kind(votes), *by_kind(features)], [*voted, *looks], strict=True)])
        .groupBy("kind", *voted, *looks).agg(F.count("*").alias("n")).persist()
    )
    classifiers = [_learned(counts.where(F.col("kind") == kind), kind, voted, looks) for kind in CANDIDATES]
    counts.unpersist()
    return classifiers


def _learned(counts: DataFrame, kind: str, voted: list[str], looks: list[str]) -> Classifier:
    if not counts.head(1):
        return Classifier(kind, -1.0, [{} for _ in looks])
    chance = _estimated(counts, voted)
    rows = (
        counts.withColumn("chance", chance).select("n", "chance", F.posexplode(F.array(*looks)).alias("look", "value"))
        .groupBy("look", "value").agg(F.sum(F.col("n") * F.col("chance")).alias("yes"), F.sum(F.col("n") * (1 - F.col("chance"))).alias("no"))
        .collect()
    )
    odds: list[dict[int, float]] = []
    for look in range(len(looks)):
        seen = sorted((r for r in rows if r["look"] == look), key=lambda r: r.value)
        true, false = sum(r.yes for r in seen), sum(r.no for r in seen)
        odds.append({r.value: log((r.yes + 1) / (true + len(seen))) - log((r.no + 1) / (false + len(seen))) for r in seen})
    return Classifier(kind, log((true + 1) / (false + 1)), odds)


def _clean(text: Column) -> Column:
    """The text without the character that marks matches; positions stay."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit(OTHER))


def personal_data(docs: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Spans of personal data in each ``text`` of ``docs``.

    Returns the input rows as a struct, with an array of ``start`` and ``end``
    (in characters) for each of ``email``, ``ip``, ``card``, ``phone``,
    ``credential``, ``local_phone`` and ``id_number``. Matches that fail their
    kind's check are dropped, and what they cover is not searched again.
    """
    rows, text = carried(docs, text=_clean(F.col("text"))), F.col("text")
    kept = lambda found, check: F.transform(F.filter(found, check), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    tokens, numbers = classifiers
    rows = rows.select(
        ROW,
        *[kept(matches(text, p), CHECKS[kind]).alias(kind) for kind, p in BASE.items()],
        kept(candidates(text, tokens.kind), tokens.accepts).alias(CREDENTIAL),
        F.transform(
            F.filter(candidates(text, numbers.kind), numbers.accepts),
            lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), _announced(m, PHONE_WORDS).alias("phone")),
        ).alias("numbers"),
    )
    of = lambda phone: F.transform(F.filter("numbers", lambda m: m["phone"] == phone), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return rows.select(ROW, *BASE, CREDENTIAL, of(True).alias(LOCAL_PHONE), of(False).alias(ID_NUMBER))


def listed(*kinds: str) -> Column:
    """All spans of some kinds as text: kind:start:end by start, then in the order of the kinds."""

    def numbered(k: int) -> Column:
        return F.transform(kinds[k], lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end")))

    spans = [numbered(k) for k in range(len(kinds))]
    names = F.array(*[F.lit(k) for k in kinds])
    write = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(F.concat(*spans)), write), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; ``n_spans`` counts all kinds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return personal_data(docs, learn_personal(docs)).select(
        f"{ROW}.doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(*BASE), 256).alias("base_sha256"),
        listed(*KINDS).alias("spans"),
        sum((F.size(kind) for kind in KINDS), F.lit(0)).cast("long").alias("n_spans"),
    )
