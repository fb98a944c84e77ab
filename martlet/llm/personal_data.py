"""Personal data: exact patterns, widened by weakly supervised spans.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
patterns with exact checks. Looser patterns add candidates, such as spelled-out
addresses and phone numbers without a country code. Four labelers vote on every
candidate, with yes, no or no opinion:

- shape: is it built as such data must be, as with a card's check digit?
- gazetteer: does it have a known ending, prefix or range?
- context: do the words before it announce this kind of data, or something else?
- grouping: are its parts of the usual lengths?

Expectation-maximisation estimates how reliable each labeler is from how they
agree, over the counts of all vote patterns of the corpus. A logistic regression
trained on the resulting probabilities decides on the candidates. Exact matches
always stay.

All of it runs as built-in SQL functions on each row. Only the counts of vote
patterns reach the driver, at most 81 for each kind. Positions count code points
and exclude the end. A null or empty text has no spans. Repeated rows each get
their own result. Work grows with the length of a text and its number of matches,
not with their square.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("shape", "gazetteer", "context", "grouping")

# A match of the first three can only start where no match of the same run could
# have started before, so a very long run of letters or digits is read once.
_EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9.-])[0-9]{4}([.\x20-]{0,2})[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?(?![0-9.-])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9.-])",
}
#: What a text must contain for either pattern to match, which is cheap to test.
_HINT = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]|[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:", "card": r"[0-9]{4}|[0-9][\x20-][0-9]", "phone": r"\+[0-9]|[0-9]{3}[-. )]"}
_GAZETTEER = {
    "email": r"(?i)(?:\.|dot[)\]]) ?(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$",
    "ip": r"^(?!0+\.|255\.)(?:[0-9.]+|[23][0-9A-Fa-f]{3}:.*)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^\+|^\(?[2-9][0-9]{2}",
}
_SHAPE = {
    "email": r"(?i)(?:\.|dot[)\]]) ?[a-z]{2,24}$",
    "ip": r"\.|[A-Fa-f]",
    "card": r"^[0-9]",
    "phone": r"^\+|^\(?[2-9][0-9]{2}[-. )]{1,2}[2-9][0-9]{2}",
}
_GROUPING = {
    "email": r"^[^@]{1,64}@[^@]{3,255}$",
    "ip": r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$|:",
    "card": r"^[0-9]{16}$|^[0-9]{4}(?:[ -][0-9]{4}){3}$",
    "phone": r"[0-9]{3}[-. ][0-9]{4}$",
}
_ANNOUNCED = {"email": "mail|contact|write|kontakt|correo", "ip": r"\bip\b|address|host|server", "card": "card|visa|karte|carte|tarjeta|credit", "phone": r"phone|\btel|call|mobile|fax|telefon|llam"}
_OTHERWISE = r"version|isbn|issn|order|invoice|token|serial|article|section|id\b|no\.|#"
_CONTEXT_CHARS = 30

#: Elements of an array that are handled together.
_PART = 64

_SPAN = "struct<kind:int,start:int,end:int,exact:boolean,shape:int,gazetteer:int,context:int,grouping:int>"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the exact pattern passes its further checks."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(values: Column) -> Column:
    """An array cut into arrays of ``_PART`` elements; the last has fewer, or none."""

    def cut(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(values) / F.lit(_PART)).cast("int"))
        return F.transform(starts, lambda k: F.slice(values, k * _PART + 1, F.lit(_PART)))

    return _with(values, cut)


def _running(values: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """An item of type ``kind`` for each value, left to right, without null items.
    ``step(at, value)`` gives the next ``at``, a number that starts at 0, and the item.

    Each step of a fold copies what the fold has gathered. So ``at`` is first worked
    out for the beginning of each part, and items are gathered within their part."""
    begins = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins"))

    def pass_part(acc: Column, part: Column) -> Column:
        at = F.aggregate(part, acc["at"], lambda at, value: step(at, value)[0])
        return F.struct(at.alias("at"), F.concat(acc["begins"], F.array(acc["at"])).alias("begins"))

    def add(acc: Column, value: Column) -> Column:
        at, item = step(acc["at"], value)
        return F.struct(at.alias("at"), F.concat(acc["items"], F.array(item)).alias("items"))

    def gather(part: Column, begin: Column) -> Column:
        return F.aggregate(part, F.struct(begin.alias("at"), F.array().cast(f"array<{kind}>").alias("items")), add, lambda acc: acc["items"])

    def whole(parts: Column) -> Column:
        return F.flatten(F.zip_with(parts, F.aggregate(parts, begins, pass_part, lambda acc: acc["begins"]), gather))

    return F.filter(_with(_parts(values), whole), lambda item: item.isNotNull())


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their position and the text before them. Their positions
    add up from the lengths of the matches and of the gaps between them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        before = F.lower(F.substring(piece["gap"], -_CONTEXT_CHARS, _CONTEXT_CHARS))
        match = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"), before.alias("before"))
        return end, F.when(piece["value"].isNotNull(), match)

    return _running(pieces, "struct<start:int,end:int,value:string,before:string>", step)


def _without_overlaps(spans: Column) -> Column:
    """Exact spans, and others that overlap none of them. Neither kind overlaps itself,
    so in order of position only the last exact span and the next one can be in the way."""

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        own, after = pair["own"], pair["after"]
        clear = (own["start"] >= at) & (after.isNull() | ~after["exact"] | (after["start"] >= own["end"]))
        return F.when(own["exact"], own["end"]).otherwise(at), F.when(own["exact"] | clear, own)

    pairs = _with(F.sort_array(spans), lambda s: F.arrays_zip(s.alias("own"), F.slice(s, F.lit(2), F.size(s)).alias("after")))
    return _running(pairs, _SPAN, step)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _spans(text: Column, kind: str) -> Column:
    """Exact matches and other candidates of one kind, with the labelers' votes."""

    def span(exact: bool):
        def build(m: Column) -> Column:
            sound, known, usual = (m["value"].rlike(patterns[kind]) for patterns in (_SHAPE, _GAZETTEER, _GROUPING))
            return F.struct(
                F.lit(KINDS.index(kind)),
                m["start"],
                m["end"],
                F.lit(exact),
                _vote(sound, ~sound),
                _vote(known, ~known),
                _vote(m["before"].rlike(_ANNOUNCED[kind]), m["before"].rlike(_OTHERWISE)),
                _vote(usual, ~usual),
            ).cast(_SPAN)

        return build

    exact = F.transform(F.filter(_matches(text, _EXACT[kind]), lambda m: _valid(kind, m["value"])), span(True))
    near = _matches(text, _LOOSE[kind])
    # A number that fails the check digit isn't a card, whatever the labelers say.
    loose = F.transform(F.filter(near, lambda m: _valid(kind, m["value"])) if kind == "card" else near, span(False))

    nothing = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(_HINT[kind]), _without_overlaps(F.concat(exact, loose))).otherwise(nothing)


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, so that no names clash, with its exact
    and possible spans in ``candidates``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.concat(*[_spans(text, kind) for kind in KINDS]).alias("candidates"))


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier: per kind an intercept, and one weight for
    each labeler's vote."""

    intercepts: tuple[float, ...]
    weights: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        score = F.get(F.lit(list(self.intercepts)), span["kind"])
        for name, weight in zip(LABELERS, self.weights):
            score = score + span[name] * weight
        return span["exact"] | (score > 0)


def label_reliability(counts: dict[tuple[int, ...], int], tolerance: float = 1e-6) -> dict[tuple[int, ...], float]:
    """Probability that a vote pattern marks personal data, by expectation-
    maximisation over the counts of all patterns.

    Each labeler has a chance of each vote given the truth. They start as mostly
    right, and are estimated anew from the probabilities until those settle; the
    likelihood rises with every step, so they do.
    """
    votes = (-1, 0, 1)
    labelers = range(len(next(iter(counts), ())))
    chance = {(k, v, truth): {1: 0.6, 0: 0.3, -1: 0.1}[v if truth else -v] for k in labelers for v in votes for truth in (0, 1)}
    share = 0.5
    current: dict[tuple[int, ...], float] = {}
    while True:
        updated = {}
        for pattern in counts:
            yes = share * prod(chance[k, v, 1] for k, v in enumerate(pattern))
            no = (1 - share) * prod(chance[k, v, 0] for k, v in enumerate(pattern))
            updated[pattern] = yes / (yes + no)
        if all(abs(p - current.get(pattern, 2.0)) < tolerance for pattern, p in updated.items()):
            return updated
        current = updated
        weight = {1: {p: n * current[p] for p, n in counts.items()}, 0: {p: n * (1 - current[p]) for p, n in counts.items()}}
        total = {truth: sum(weight[truth].values()) for truth in (0, 1)}
        share = (total[1] + 1) / (total[0] + total[1] + 2)
        for k, v, truth in chance:
            seen = sum(w for p, w in weight[truth].items() if p[k] == v)
            chance[k, v, truth] = (seen + 1) / (total[truth] + 3)


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """The span classifier for a corpus with a column ``candidates``."""
    spans = candidates.select(F.explode("candidates").alias("s")).select("s.*")
    rows = spans.groupBy("kind", *LABELERS).count().collect()
    training = []
    for kind in range(len(KINDS)):
        counts = {tuple(r[name] for name in LABELERS): r["count"] for r in rows if r["kind"] == kind}
        for pattern, chance in label_reliability(counts).items():
            features = Vectors.dense([float(k == kind) for k in range(len(KINDS))] + [float(v) for v in pattern])
            # Both outcomes of a pattern, each weighted by its probability.
            training += [(features, 1.0, counts[pattern] * chance), (features, 0.0, counts[pattern] * (1 - chance))]
    # One clear case of each kind and outcome, so that every corpus can be fitted.
    for kind in range(len(KINDS)):
        for vote in (1.0, -1.0):
            own = [float(k == kind) for k in range(len(KINDS))]
            training.append((Vectors.dense(own + [vote] * len(LABELERS)), float(vote > 0), 1.0))
    frame = candidates.sparkSession.createDataFrame(training, ["features", "label", "weight"]).coalesce(1)
    fitted = LogisticRegression(weightCol="weight", regParam=0.001, standardization=False).fit(frame)
    weights = fitted.coefficients.tolist()
    return SpanModel(tuple(w + fitted.intercept for w in weights[: len(KINDS)]), tuple(weights[len(KINDS) :]))


def _with_spans(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with its personal data in ``spans``."""
    candidates = _with_candidates(docs)
    model = fit_span_model(candidates)
    return candidates.select("row", F.sort_array(F.filter("candidates", model.accepts)).alias("spans"))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: the personal data of each text, by kind in
    the order of ``KINDS`` and then by position. It replaces a column of that name."""
    return _with_spans(docs).select(*[F.col("row")[name].alias(name) for name in docs.columns if name != "spans"], "spans")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with the names of their kinds in place of ``spans``."""
    in_order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        piece = F.struct(at.alias("from"), span["start"].alias("to"), F.get(F.lit(list(KINDS)), span["kind"]).alias("name"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, piece)

    def joined(part: Column) -> Column:
        # Finding a place in a text takes time by its distance from the beginning.
        begin = F.get(part, F.lit(0))["from"]
        own = F.substring(text, begin + 1, F.element_at(part, -1)["to"] - begin)
        pieces = _with(own, lambda o: F.transform(part, lambda p: F.concat(F.substring(o, p["from"] - begin + 1, p["to"] - p["from"]), F.lit("<"), p["name"], F.lit(">"))))
        return F.array_join(pieces, "")

    pieces = _running(in_order, "struct<from:int,to:int,name:string>", step)
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    parts = F.transform(F.filter(_parts(pieces), lambda part: F.size(part) > 0), joined)
    return F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind,
    as in ``<email>``. Of overlapping spans, the first is named."""
    text = F.col("row")["text"]
    masked = F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text)
    return _with_spans(docs).select(*[(masked if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns])


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    named = F.transform(spans, lambda s: F.concat_ws(":", F.get(F.lit(list(KINDS)), s["kind"]), s["start"], s["end"]))
    return F.array_join(named, ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact matches of each kind, a digest of their positions, and all spans, for
    every row of the ``documents`` table."""
    found = with_personal_data(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    exact = found.withColumn("exact", F.filter("spans", lambda s: s["exact"]))

    def number(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return exact.select("doc_id", *map(number, KINDS), F.sha2(_listed(F.col("exact")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
