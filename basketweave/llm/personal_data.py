"""Find personal data by validated formats, and learn from their contexts to find identifiers of other forms.

Validated matches and keys of known shapes are seeds. The words around any identifier-like string form
patterns, which gives a graph of patterns and instances. A pattern earns confidence from the share of its
instances known to be of one kind. It then vouches for those others that could be of that kind, and they
in turn for further patterns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.llm.columns import document_key
from basketweave.llm.lookup import look_up
from basketweave.plans.joins import HotKeys, lookup_join
from basketweave.plans.lineage import (
    IterationCheckpointer,
    checkpoint_and_coalesce,
    checkpoint_with_metrics,
)

# The base formats. Look-behinds and possessive repeats keep the search linear without changing a match.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CARD_DIGITS, PHONE_DIGITS = (12, 19), (9, 15)

# Anything that could be an identifier: letters and digits, joined by punctuation or by a space between digits.
# A match takes in the punctuation before it, so that each run of these characters is tried only once.
CONNECTOR_CHARS = "._@+/-"
CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}0-9{CONNECTOR_CHARS}])[{CONNECTOR_CHARS}]*+(?=[\p{{L}}._+/-]*+[0-9@])"
    rf"[\p{{L}}0-9]++(?:(?:[{CONNECTOR_CHARS}]++|(?<=[0-9]) (?=[0-9]))[\p{{L}}0-9]++)*+"
)

# Every format and every candidate holds one of these characters.
DIGIT_OR_AT_PATTERN = "[0-9@]"

# A candidate of a card's or an address's form has failed that format's check, and counts against its patterns.
NEAR_MISS_PATTERN = r"^(?:[0-9](?:[ -]?[0-9]){11,18}|[0-9]++(?:\.[0-9]++){3})$"

# Further seeds, wherever no letter or digit adjoins them: long hexadecimal keys, and tokens with well-known prefixes.
SEED_PATTERNS = {
    "key": r"(?=[a-f]*+[0-9])[0-9a-f]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}"
}

# What a value must look like for a pattern to make it one of a kind. These are far looser than the formats.
LOOSE_PATTERNS = {
    "email": r"@",
    "ip": r"^[0-9]{1,3}(?:[._-][0-9]{1,3}){3}(?![0-9])",
    "card": r"^[0-9xX](?:[ ./-]?[0-9xX]){11,18}$",
    "phone": r"^(?![0-9]{4}(?:[./-][0-9]{2}){2}$|(?:[0-9]{1,2}[./-]){2}[0-9]{4}$)[0-9]{2}(?:[ ./-]?[0-9A-Z]){5,13}$",
    "key": r"^(?=\P{L}*+\p{L})\S{16,}$",
}

VALUE_PLACEHOLDER = "{}"

# Up to two words from the start of a text, with whatever comes before each.
TWO_WORDS_PATTERN = r"^(?:\P{L}*+\p{L}++){0,2}"


@dataclass(frozen=True)
class PersonalDataScan:
    """What was found in ``docs``. ``patterns`` lists the trusted contexts as ``pattern, kind, confidence``."""

    docs: DataFrame
    spans: DataFrame
    patterns: DataFrame

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        seed_shapes: Mapping[str, str] = SEED_PATTERNS,
        *,
        outlines: Mapping[str, str] = LOOSE_PATTERNS,
        min_length: int = 6,
        min_confidence: float = 0.7,
        min_support: int = 3,
    ) -> PersonalDataScan:
        """Search every whole ``text``.

        Base spans are the leftmost non-overlapping matches of each of ``FORMATS`` that pass its check:
        address parts up to 255, 12 to 19 card digits with a Luhn sum, 9 to 15 phone digits. They and the
        matches of ``seed_shapes``, which maps further kinds to expressions, are the seeds. Outside them, any
        identifier of ``min_length`` characters with a digit or an ``@`` is a candidate.

        A pattern is trusted once ``min_support`` different known values of a kind stand in it, and their
        share of its values is above ``min_confidence`` by a standard error; copies of a text therefore add
        nothing. Its candidates become known if they match that kind's entry in ``outlines``, or if it has
        none. This goes on until no value is added. Tied kinds resolve to the last by name.
        """
        mentions, n_mentions = checkpoint_and_coalesce(
            _extract_mentions(docs, seed_shapes, outlines, min_length)
        )
        edges, n_edges = checkpoint_and_coalesce(
            mentions.selectExpr(
                "explode(patterns) AS pattern",
                "value",
                "seed_kind",
                "is_open",
                "ruled_out",
            ).distinct()
        )
        hot = {key: HotKeys(edges, [key], n_edges) for key in ("pattern", "value")}
        learned = edges.selectExpr("value", "0D AS confidence", "'' AS kind").limit(0)
        n_learned = 0
        state = IterationCheckpointer()
        while True:
            judged = lookup_join(
                edges,
                learned,
                ["value"],
                "left",
                lookup_rows=n_learned,
                hot=hot["value"],
            )
            patterns, n_patterns = checkpoint_and_coalesce(
                _select_trusted_patterns(judged, min_confidence, min_support)
            )
            unknown = judged.filter("is_open AND kind IS NULL").drop(
                "confidence", "kind"
            )
            vouched = lookup_join(
                unknown,
                patterns,
                ["pattern"],
                lookup_rows=n_patterns,
                hot=hot["pattern"],
            )
            fitting = vouched.filter("NOT array_contains(ruled_out, kind)").groupBy(
                "value"
            )
            added = fitting.agg(F.expr("max(struct(confidence, kind)) AS best")).select(
                "value", "best.*"
            )
            n_before = n_learned
            learned, n_learned = state.stage_measured(
                learned.unionByName(added), "count(*)"
            )
            if n_learned == n_before:
                break

        hot_values = HotKeys(mentions, ["value"], n_mentions)
        judged = lookup_join(
            mentions, learned, ["value"], "left", lookup_rows=n_learned, hot=hot_values
        )
        spans = judged.filter(
            "seed_kind IS NOT NULL OR is_open AND kind IS NOT NULL"
        ).selectExpr(
            "key",
            "start",
            "end",
            "coalesce(seed_kind, kind) AS kind",
            "CASE WHEN is_base THEN 'base' WHEN is_open THEN 'context' ELSE 'shape' END AS origin",
            "IF(is_open, confidence, 1D) AS confidence",
        )
        return cls(docs, spans, patterns)

    def annotated(self) -> DataFrame:
        """The documents with ``spans``: an array of ``start, end, kind, origin, confidence``, empty if there is none.

        Places count code points from 0, the end excluded. Spans are ordered by start, then by kind as in
        ``FORMATS``; seeds of different kinds may overlap. ``origin`` is base, shape or context.
        """
        return self._with_spans(self.spans)

    def redacted(self) -> DataFrame:
        """As ``annotated``, with each span of ``text`` replaced by ``[kind]``; overlapping spans become one mark.

        A null text stays null. The work is linear in a text's length, however many spans it has.
        """
        earlier = (
            Window.partitionBy("key")
            .orderBy(*_span_order())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        annotated = self._with_spans(
            self.spans.withColumn(
                "reach", F.coalesce(F.max("end").over(earlier), F.lit(0))
            )
        )
        gap = (
            "array_join(slice(characters, span.reach + 1, span.start - span.reach), '')"
        )
        marks = f"transform(spans, span -> IF(span.start < span.reach, '', concat({gap}, '[', span.kind, ']')))"
        head = f"transform(array(split(text, '')), characters -> array_join({marks}, ''))[0]"
        masked = F.expr(
            f"IF(size(spans) = 0, text, concat({head}, substr(text, array_max(spans.end) + 1)))"
        )
        return annotated.withColumns(
            {
                "text": masked,
                "spans": F.transform("spans", lambda s: s.dropFields("reach")),
            }
        )

    def _with_spans(self, spans: DataFrame) -> DataFrame:
        ordered = F.struct(
            *_span_order(), F.struct(*spans.drop("key").columns).alias("span")
        )
        listed = spans.groupBy("key").agg(
            F.sort_array(F.collect_list(ordered))["span"].alias("spans")
        )
        joined, found = look_up(
            self.docs,
            document_key(),
            *checkpoint_with_metrics(listed, "sum(size(spans))"),
        )
        return joined.withColumn(
            "spans", F.coalesce(F.col(found)["spans"], F.array())
        ).drop(found)


def _span_order() -> list[Column | str]:
    return ["start", F.array_position(F.lit(list(PII_PATTERNS)), F.col("kind")), "kind"]


def _select_trusted_patterns(
    edges: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """A pattern's confidence is the lower end of Wilson's interval, at one standard error, for its leading kind."""
    votes = edges.groupBy(
        "pattern", F.expr("IF(is_open, kind, seed_kind) AS vote")
    ).agg(F.expr("count(*) AS k"))
    tallied = votes.groupBy("pattern").agg(
        F.expr("max(struct(k, vote)) FILTER (WHERE vote IS NOT NULL) AS best"),
        F.expr("sum(k) AS n"),
    )
    lower_bound = "(best.k + 0.5D - sqrt(best.k * (1 - best.k / n) + 0.25D)) / (n + 1) AS confidence"
    scored = tallied.filter(F.col("best.k") >= min_support).selectExpr(
        "pattern", "best.vote AS kind", lower_bound
    )
    return scored.filter(F.col("confidence") >= min_confidence)


def _extract_mentions(
    docs: DataFrame,
    shapes: Mapping[str, str],
    outlines: Mapping[str, str],
    min_length: int,
) -> DataFrame:
    """Seeds and the candidates outside them, with a digest as ``value``. An open one may yet be learned."""
    kind, value = F.col("kind"), F.col("value")
    valid = _find_regex_matches(docs, shapes).filter(
        _passes_validation(kind, value, min_length)
    )
    earlier = Window.partitionBy("key").orderBy("start")
    later = Window.partitionBy("key").orderBy(F.desc("start"))
    overlaps = (
        F.max(F.expr("IF(kind IS NULL, NULL, end)")).over(earlier) > F.col("start")
    ) | (F.min(F.expr("IF(kind IS NULL, NULL, start)")).over(later) < F.col("end"))
    apart = valid.withColumn("overlaps", overlaps).filter(
        "kind IS NOT NULL OR overlaps IS NOT TRUE"
    )
    unlike = F.array(
        *(F.when(~value.rlike(outline), name) for name, outline in outlines.items())
    )
    return apart.select(
        "key",
        "start",
        "end",
        kind.isin(*PII_PATTERNS).alias("is_base"),
        kind.alias("seed_kind"),
        (kind.isNull() & ~value.rlike(NEAR_MISS_PATTERN)).alias("is_open"),
        F.array_compact(unlike.cast("array<string>")).alias("ruled_out"),
        _build_context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        F.unhex(F.md5(value)).alias("value"),
    )


def _find_regex_matches(docs: DataFrame, shapes: Mapping[str, str]) -> DataFrame:
    """``key, kind, value, start, end, before, after`` for each possible seed or, with a null kind, candidate.

    SQL does not tell where a match is, but splitting at the matches gives the gaps between them, and
    places are running sums of both.
    """
    delimited = {
        kind: f"(?<![A-Za-z0-9])(?:{shape})(?![A-Za-z0-9])"
        for kind, shape in shapes.items()
    }
    searches = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.regexp_extract_all("text", F.lit(expression), 0).alias("found"),
            F.split("text", expression).alias("gaps"),
        )
        for kind, expression in {
            **delimited,
            **PII_PATTERNS,
            None: CANDIDATE_PATTERN,
        }.items()
    ]
    promising = docs.filter(
        F.col("text").rlike("|".join([DIGIT_OR_AT_PATTERN, *delimited.values()]))
    )
    searched = promising.select(
        document_key().alias("key"), F.inline(F.array(*searches))
    )

    def described(match: Column, i: Column) -> Column:
        gap = F.col("gaps")[i]
        next_gap = F.col("gaps")[i + 1]
        value = F.when(
            F.col("kind").isNull(), F.ltrim(match, F.lit(CONNECTOR_CHARS))
        ).otherwise(match)
        backwards = F.reverse(
            F.concat(gap, F.left(match, F.length(match) - F.length(value)))
        )
        return F.struct(
            i.alias("number"),
            value.alias("value"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.reverse(F.regexp_extract(backwards, TWO_WORDS_PATTERN, 0)).alias(
                "before"
            ),
            F.regexp_extract(next_gap, TWO_WORDS_PATTERN, 0).alias("after"),
        )

    matches = searched.select("key", "kind", F.inline(F.transform("found", described)))
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("number"))
        .cast("int")
    )
    placed = matches.distinct().repartition("key").withColumn("end", end)
    return placed.withColumn("start", F.col("end") - F.length("value"))


def _passes_validation(kind: Column, value: Column, min_length: int) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    from_right = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        from_right, lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    has_luhn_sum = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return (
        F.when(
            kind.isNull(),
            (F.length(value) >= min_length) & value.rlike(DIGIT_OR_AT_PATTERN),
        )
        .when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255),
        )
        .when(
            kind == "card", F.when(F.length(digits).between(*CARD_DIGITS), has_luhn_sum)
        )
        .when(kind == "phone", F.length(digits).between(*PHONE_DIGITS))
        .otherwise(True)
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """One or two words before, two after, and one on each side, with the punctuation between, in lower case."""
    before, after = (
        F.regexp_replace(F.lower(side), r"[\s0-9]+", " ") for side in (before, after)
    )

    def words_before(n: int) -> Column:
        return F.regexp_substr(
            before, F.lit(rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}*+){{{n}}}$")
        )

    def words_after(n: int) -> Column:
        return F.regexp_substr(after, F.lit(rf"^(?:\P{{L}}*+\p{{L}}++){{{n}}}"))

    slot = F.lit(VALUE_PLACEHOLDER)
    return F.array_compact(
        F.array(
            F.concat(words_before(1), slot),
            F.concat(words_before(2), slot),
            F.concat(words_before(1), slot, words_after(1)),
            F.concat(slot, words_after(2)),
        )
    )
