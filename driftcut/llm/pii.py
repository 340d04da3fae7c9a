"""Information-theoretic PII sanitisation (Sánchez and Batet, 2016).

Masking an address is not enough if a rare surname or street name next to it allows re-identification.
Protected entities are detected with regexes. Corpus statistics then measure how much a term ``t``
discloses about an entity ``c``:

    PMI(c; t) / IC(c)  =  log(p(c, t) / (p(c) p(t))) / -log p(c)

The score is 1 if the term occurs only with the entity, and 0 if the two are independent. Probabilities
are fractions of all documents; ``p(c, t)`` is the fraction that contains both, at any distance.

Any rare word in a text co-occurs once with that text's entities by chance. Before a pair is scored, a
fraction of one text is therefore subtracted from both ``p(c, t)`` and ``p(t)`` (absolute discounting).
This lowers the score of words that also occur elsewhere, while a term that occurs only with the entity
still scores 1.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from driftcut.functions.evaluation import once
from driftcut.llm.documents import (
    DOC_KEY,
    hint_shuffle_hash,
    keyed,
    broadcast_if_small,
    restore_input_rows,
    join_findings,
)
from driftcut.llm.expressions import before, let, prefix_scan
from driftcut.llm.pii_patterns import (
    DETECTORS,
    TERM_CHAR_PATTERN,
    Detector,
    find_matches,
    find_mentions,
)
from driftcut.operators.skew import salted_join_by_counts
from driftcut.settings import BROADCAST_ROWS
from driftcut.workspace import Scratch, observe_metrics, store

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"


def truncate(term: Column) -> Column:
    """Generalise a term to its first three characters, as in ``zur*``."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Detectors and thresholds that control PII redaction.

    A term reveals an entity if its disclosure score exceeds ``max_disclosure`` after discounting the
    fraction ``discount`` of one shared text as chance co-occurrence. ``generalise`` maps a lowercase term
    to a broader one, for example using a taxonomy, or to null if there is none.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    max_disclosure: float = 0.8
    discount: float = 0.75
    generalise: Callable[[Column], Column] = truncate

    def __post_init__(self):
        if not 0 <= self.discount < 1:
            raise ValueError(
                f"discount must be at least 0 and less than 1, not {self.discount}"
            )

    def terms(self, text: Column) -> Column:
        """Return the distinct terms of a text and their generalisations, which are scored like any other term."""
        distinct_terms = array_distinct(
            regexp_extract_all(lower(text), lit(f"{TERM_CHAR_PATTERN}++"), 0)
        )
        return let(
            distinct_terms,
            body=lambda terms: array_union(
                terms, transform(terms, lambda t: self.generalise(t))
            ),
        )


def _find_docs_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``DOC_KEY``, ``text`` and the distinct ``entities`` of documents with at least one entity."""
    entities = array_distinct(find_mentions(col("text"), policy.detectors)["entity"])
    return (
        keyed(docs).withColumn("entities", once(entities)).filter("size(entities) > 0")
    )


def _explode_entities(entity_docs: DataFrame) -> DataFrame:
    return entity_docs.selectExpr(*DOC_KEY, "explode(entities) AS entity")


def _deduplicate_cooccurring_entities(
    entity_docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep one representative for each group of entities that occur in exactly the same documents.

    Such entities are revealed by the same terms, so a document listing thousands of addresses only needs
    its terms paired with one of them. The added ``counted`` column holds each of the ``entities`` with
    its document frequency, ``with_entity``.
    """
    representatives = (
        _explode_entities(entity_docs)
        .groupBy("entity")
        .agg(
            expr("count(1) AS with_entity"),
            F.sum(xxhash64(*DOC_KEY).cast("decimal(20, 0)")).alias("places"),
        )
        .groupBy("places", "with_entity")
        .agg(expr("min(entity) AS entity"))
        .drop("places")
    )
    mentions = salted_join_by_counts(
        _explode_entities(entity_docs),
        scratch.store(representatives),
        ["entity"],
        "with_entity",
    )
    entities = mentions.groupBy(*DOC_KEY).agg(
        expr("collect_set(struct(entity, with_entity)) AS counted")
    )
    return (
        entity_docs.drop("entities")
        .join(hint_shuffle_hash(entities), DOC_KEY)
        .withColumn("entities", col("counted.entity"))
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Term statistics for ``n_docs`` documents; ``counts`` holds each term's document frequency, ``with_term``.

    A term ``is_common`` if it accounts for more than ``1 / BROADCAST_ROWS`` of the summed counts. Fewer than
    ``BROADCAST_ROWS`` terms can qualify, so they are safe to broadcast regardless of corpus size.
    """

    counts: DataFrame
    n_docs: int
    is_common: Column


def _build_vocabulary(
    docs: DataFrame, policy: RedactionPolicy, scratch: Scratch
) -> _Vocabulary:
    counts = (
        _explode_terms(docs, policy).groupBy("term").agg(expr("count(1) AS with_term"))
    )
    counts, observation = observe_metrics(counts, uses="coalesce(sum(with_term), 0)")
    counts = scratch.store(counts)
    is_common = col("with_term") > observation.get["uses"] // BROADCAST_ROWS.get(
        docs.sparkSession
    )
    return _Vocabulary(counts, docs.count(), is_common)


def _explode_terms(
    docs: DataFrame, policy: RedactionPolicy, *columns: str
) -> DataFrame:
    return docs.select(*columns, explode(policy.terms(col("text"))).alias("term"))


def _build_term_entity_pairs(
    entity_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return every ``term`` and ``entity`` pair within each document, with the document's ``variant``."""
    terms = _explode_terms(entity_docs, policy, "variant", "entities")
    return terms.selectExpr("variant", "term", "explode(entities) AS entity")


def _build_candidate_pairs(
    entity_docs: DataFrame,
    common_terms: DataFrame,
    n_docs: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Build pairs like ``_build_term_entity_pairs``, pruning ``common_terms`` too frequent to reveal the entity.

    A term cannot disclose more than its own information content, however often the two co-occur, so revealing
    requires ``p(t) < p(c) ** max_disclosure``. The bound has a margin of one document for rounding errors.
    """
    max_doc_frequency = (
        n_docs * F.pow(col("with_entity") / n_docs, lit(policy.max_disclosure)) + 1
    )
    return (
        _explode_terms(entity_docs, policy, "variant", "counted")
        .join(broadcast(common_terms), "term", "left")
        .selectExpr("variant", "term", "with_term", "inline(counted)")
        .filter(isnull("with_term") | (col("with_term") < max_doc_frequency))
        .select("variant", "term", "entity")
    )


def _compute_disclosures(
    pairs: DataFrame,
    entity_docs: DataFrame,
    vocabulary: _Vocabulary,
    policy: RedactionPolicy,
    scratch: Scratch,
) -> DataFrame:
    pair_counts = pairs.groupBy("term", "entity").agg(
        expr("count(1) AS together"), expr("count(DISTINCT variant) AS support")
    )
    entity_counts = (
        _explode_entities(entity_docs)
        .groupBy("entity")
        .agg(expr("count(1) AS with_entity"))
    )
    pair_counts = salted_join_by_counts(
        pair_counts, scratch.store(entity_counts), ["entity"], "with_entity"
    )
    pair_counts = salted_join_by_counts(
        pair_counts, vocabulary.counts, ["term"], "with_term"
    )
    information_content = log(lit(vocabulary.n_docs) / col("with_entity"))

    def compute_score(discount: float) -> Column:
        chance_count = discount * col("together") / col("support")
        p_entity_given_term = (col("together") - chance_count) / (
            col("with_term") - chance_count
        )
        return try_divide(
            log(p_entity_given_term) + information_content, information_content
        )

    score_columns = compute_score(0).alias("disclosure"), compute_score(
        policy.discount
    ).alias("smoothed")
    return pair_counts.select(
        "entity", "term", "support", "with_entity", "with_term", *score_columns
    )


def disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the ``disclosure`` score of every co-occurring ``entity`` and ``term``.

    ``support`` is the number of distinct texts containing both, and ``smoothed`` is the score after the policy's
    discount. Both scores are null for an entity that occurs in every document, as it carries no information.
    The result is intended for tuning a policy and contains unredacted PII.
    """
    with Scratch(docs.sparkSession, "pii") as scratch:
        entity_docs = scratch.store(_find_docs_with_entities(docs, policy))
        vocabulary = _build_vocabulary(docs, policy, scratch)
        scores = _compute_disclosures(
            _build_term_entity_pairs(entity_docs, policy),
            entity_docs,
            vocabulary,
            policy,
            scratch,
        )
        return store(scores, "disclosures")


def _find_revealing_terms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``DOC_KEY`` and ``revealing``, the terms that reveal an entity mentioned in the same document."""
    with Scratch(docs.sparkSession, "pii") as scratch:
        entity_docs = scratch.store(
            _deduplicate_cooccurring_entities(
                scratch.store(_find_docs_with_entities(docs, policy)), scratch
            )
        )
        vocabulary = _build_vocabulary(docs, policy, scratch)
        common_terms = scratch.store(vocabulary.counts.filter(vocabulary.is_common))
        pairs = _build_candidate_pairs(
            entity_docs, common_terms, vocabulary.n_docs, policy
        )
        scores = _compute_disclosures(pairs, entity_docs, vocabulary, policy, scratch)
        risky_pairs = scratch.store(
            scores.filter(col("smoothed") > policy.max_disclosure)
        )
        exposed_entities = scratch.store(
            risky_pairs.select("entity", "with_entity").distinct()
        )
        risky_terms = scratch.store(
            risky_pairs.groupBy("term", "with_term").agg(
                expr("collect_list(entity) AS revealed")
            )
        )
        exposed_mentions = scratch.store(
            salted_join_by_counts(
                _explode_entities(entity_docs),
                exposed_entities,
                ["entity"],
                "with_entity",
            )
        )
        safe_common_terms = common_terms.join(
            broadcast(risky_terms.filter(vocabulary.is_common)), "term", "left_anti"
        )
        doc_terms = _explode_terms(
            entity_docs.join(exposed_mentions, DOC_KEY, "left_semi"), policy, *DOC_KEY
        )
        doc_terms = doc_terms.join(broadcast(safe_common_terms), "term", "left_anti")
        revealing_terms = (
            salted_join_by_counts(doc_terms, risky_terms, ["term"], "with_term")
            .selectExpr(*DOC_KEY, "term", "explode(revealed) AS entity")
            .join(exposed_mentions, [*DOC_KEY, "entity"], "left_semi")
            .groupBy(*DOC_KEY)
            .agg(expr("collect_set(term) AS revealing"))
        )
        return broadcast_if_small(
            store(revealing_terms, "revealing-terms"),
            "size(revealing) + length(array_join(revealing, '')) div 8",
        )


def _build_edits(
    text: Column, revealing_terms: Column, policy: RedactionPolicy
) -> Column:
    """Return the spans to redact with their ``replacement``, sorted by start and then longest first."""

    def build_edit(match: Column, kind: Column, replacement: Column) -> Column:
        sort_key = struct(
            match["start"].alias("start"),
            (-match["end"]).alias("longest"),
            (kind == TERM_KIND).alias("last"),
        )
        offsets = (
            match[name].alias(name)
            for name in ("start", "end", "byte_start", "byte_end")
        )
        return struct(
            sort_key.alias("order"),
            kind.alias("kind"),
            *offsets,
            replacement.alias("replacement"),
        )

    def mask_entity(mention: Column) -> Column:
        return build_edit(
            mention, mention["kind"], concat(lit("["), upper(mention["kind"]), lit("]"))
        )

    def generalise_term(match: Column) -> Column:
        generalised = policy.generalise(lower(match["value"]))
        return build_edit(
            match,
            lit(TERM_KIND),
            when(~array_contains(revealing_terms, generalised), generalised).otherwise(
                REDACTION_PLACEHOLDER
            ),
        )

    def resolve_overlaps(edits: Column, running_max_end: Column) -> Column:
        """Drop term edits contained in a mask, and fully redact terms that partially overlap one.

        Generalising a partially masked term could leak the masked part.
        """

        def redact_if_overlapping(edit: Column, i: Column) -> Column:
            overlaps = (edit["start"] < before(running_max_end, i)) | (
                get(edits, i + 1)["start"] < edit["end"]
            )
            redacted = edit.withField("replacement", lit(REDACTION_PLACEHOLDER))
            return when((edit["kind"] == TERM_KIND) & overlaps, redacted).otherwise(
                edit
            )

        resolved = transform(edits, redact_if_overlapping)
        return F.filter(
            resolved,
            lambda edit, i: (edit["kind"] != TERM_KIND)
            | (edit["end"] > before(running_max_end, i)),
        )

    term_matches = F.filter(
        find_matches(text, f"{TERM_CHAR_PATTERN}++"),
        lambda match: array_contains(revealing_terms, lower(match["value"])),
    )
    term_edits = when(
        revealing_terms.isNotNull(), transform(term_matches, generalise_term)
    ).otherwise(array())
    sorted_edits = sort_array(
        concat(
            transform(find_mentions(text, policy.detectors), mask_entity), term_edits
        )
    )
    return let(
        sorted_edits,
        body=lambda edits: let(
            edits, prefix_scan(edits["end"], greatest), body=resolve_overlaps
        ),
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted edits to the text. Slices by byte offset, since code point offsets require a scan."""

    def rewrite(
        text_bytes: Column, sorted_edits: Column, running_max_end: Column
    ) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            previous_end = before(running_max_end, i)
            gap = substr(
                text_bytes,
                previous_end + 1,
                greatest(edit["byte_start"] - previous_end, lit(0)),
            ).cast("string")
            return concat(
                gap,
                when(edit["byte_end"] > previous_end, edit["replacement"]).otherwise(
                    ""
                ),
            )

        suffix = substr(text_bytes, element_at(running_max_end, -1) + 1).cast("string")
        return concat(array_join(transform(sorted_edits, build_segment), ""), suffix)

    edited_text = let(
        text.cast("binary"),
        edits,
        prefix_scan(edits["byte_end"], greatest),
        body=rewrite,
    )
    return when(size(edits) > 0, edited_text).otherwise(text)


def _with_edits(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    joined = join_findings(docs, _find_revealing_terms(docs, policy))
    return joined.select(
        "row",
        "text",
        once(_build_edits(col("text"), col("revealing"), policy)).alias("edits"),
    )


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and the ``sanitised`` text for each row of ``docs`` (``doc_id``, ``text``).

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``; spans are
    sorted by start. Every valid detector match produces a span, even where kinds overlap. Kind ``term``
    marks each occurrence of a term that reveals an entity in the same document. The term is generalised,
    or fully redacted if its generalisation is also revealing. Documents without entities are unchanged.

    Null text is treated as empty, and long text is searched without truncation. Duplicate rows count as
    separate documents, but identical texts are discounted as one. Rows with null or duplicate ids are
    evaluated individually. Other columns are ignored, and empty input gives an empty result.
    """
    spans = transform(
        "edits", lambda edit: edit.dropFields("order", "byte_start", "byte_end")
    )
    return _with_edits(docs.select("doc_id", "text"), policy).select(
        "row.doc_id",
        spans.alias("spans"),
        _apply_edits(col("text"), col("edits")).alias("sanitised"),
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return all rows and columns of ``docs``, with text sanitised as in ``find_personal_data``. Null text stays null."""
    return restore_input_rows(
        _with_edits(docs, policy), _apply_edits(col("text"), col("edits"))
    )
