"""Redact personal data and the terms that disclose it, using only built-in Spark functions.

Masking an address helps little if the name beside it occurs nowhere else. Following Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term t
discloses the fraction PMI(e; t) / IC(e) of the information in a protected entity e, where

    IC(e) = -log p(e)        PMI(e; t) = log(p(e, t) / (p(e) p(t)))

and each p is a fraction of all documents; p(e, t) counts those containing both, at any distance.
Disclosure is 1 for a term that occurs only with the entity, and 0 for one independent of it. A term
above the disclosure threshold is generalised to a prefix, or redacted if the prefix is above it too.

Every pair is scored, however rare. Since any term can co-occur with an entity once by chance, the
PMI ratio is smoothed towards 1: by half for one co-occurrence, and negligibly for several.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.names import bind
from lakeprep.llm.frames import (
    broadcast_if_small,
    index_range,
    prefilter_by_hash,
    text_key,
    to_valid_utf8,
)
from lakeprep.llm.personal_data import DETECTORS, Detector, find_spans, replace_spans
from lakeprep.operators.joins import lookup, semi_join
from lakeprep.sources.files import unique_name
from lakeprep.sources.scratch import Store, materialize, working_tables

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_DETECTOR = Detector("term", f"[{TERM_CHARACTERS}]+")
REDACTION_MARKER = "[REMOVED]"

# A text's entities are paired with its terms in blocks of this size, to spread the work across tasks.
ENTITIES_PER_BLOCK = 32


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for entity detection and term redaction.

    A term is replaced throughout a text if it discloses more than ``max_disclosure`` of any entity
    in that text. A generalised term keeps its first ``stem_length`` characters, followed by ``*``.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    stem_length: int = 3


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitised``, the full ``text`` with those spans replaced.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``replacement``.
    Detector spans come first, ordered by detector and then start, and are replaced by their kind,
    as in ``[EMAIL]``; spans of different kinds may overlap. Disclosing terms follow, with kind
    ``term``. Entities and terms are compared in lower case.

    A text without a protected entity is never changed, and a null text stays null with no spans.
    Every row counts as a document, including duplicates. Documents are joined on their text, so
    ``doc_id`` may be null or duplicated.
    """
    key_col = unique_name("text_key")
    spans_col = unique_name("spans")
    texts = documents.select(to_valid_utf8().alias("text"))
    with working_tables(documents.sparkSession) as store:
        entity_texts = store(_find_texts_with_entities(texts, policy))
        disclosing_forms = store(
            _find_disclosing_forms(texts, entity_texts, policy, store)
        )
        spans = _collect_spans_by_text(
            entity_texts,
            _build_term_replacements(entity_texts, disclosing_forms, policy),
            policy,
        )
        spans = materialize(spans.toDF(key_col, spans_col))
    with_spans = lookup(
        documents.withColumn(key_col, text_key()), broadcast_if_small(spans), [key_col]
    )
    sanitised_text = replace_spans(to_valid_utf8(), F.col(spans_col))
    output_columns = {
        "spans": F.coalesce(
            spans_col, F.array().cast(spans.schema[spans_col].dataType)
        ),
        "sanitised": F.when(F.isnotnull(spans_col), sanitised_text).otherwise(
            F.col("text")
        ),
    }
    return with_spans.withColumns(output_columns).drop(key_col, spans_col)


def _find_texts_with_entities(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each distinct ``text`` containing an entity, with ``mentions``, ``copies`` and ``key``."""

    def wrap_if_nonempty(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, F.array(spans))

    spans = F.concat(
        *(find_spans(F.col("text"), detector) for detector in policy.detectors)
    )
    entity_texts = texts.select(
        "text", F.explode(bind(spans, wrap_if_nonempty)).alias("mentions")
    )
    deduplicated = entity_texts.groupBy("text", "mentions").agg(
        F.count("*").alias("copies")
    )
    return deduplicated.withColumn("key", text_key())


def _stem(term: Column, policy: SanitisationPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_length), F.lit("*"))


def _explode_forms(policy: SanitisationPolicy) -> Column:
    """Explode ``text`` into one row per distinct ``form``: a lower-cased term or its stem."""

    def add_stems(terms: Column) -> Column:
        return F.array_union(
            terms, F.transform(terms, lambda term: _stem(term, policy))
        )

    raw_terms = F.array_distinct(F.split("text", f"[^{TERM_CHARACTERS}]+"))
    forms = bind(F.transform(raw_terms, lambda term: F.lower(term)), add_stems)
    return F.explode(forms).alias("form")


def _collect_entities(entity_texts: DataFrame) -> DataFrame:
    """Collect each text's ``entities`` as structs of ``entity`` and document frequency ``n_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms. They are keyed by
    a digest of those texts, so a whole directory of addresses is scored as one entity.
    """
    entity_name = F.concat_ws(":", "kind", F.lower("value")).alias("name")
    mentions = entity_texts.select("key", "copies", F.inline("mentions"))
    occurrences = mentions.select("key", "copies", entity_name).distinct()
    digest = F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), "key")) for seed in range(2)))
    entity_counts = occurrences.groupBy("name").agg(
        digest.alias("entity"), F.sum("copies").alias("n_entity")
    )
    entities = F.sort_array(F.collect_set(F.struct("entity", "n_entity"))).alias(
        "entities"
    )
    return (
        lookup(occurrences, entity_counts, ["name"])
        .groupBy("key", "copies")
        .agg(entities)
    )


def _find_disclosing_forms(
    texts: DataFrame, entity_texts: DataFrame, policy: SanitisationPolicy, store: Store
) -> DataFrame:
    """Return each text's ``key`` with every ``form`` in it that discloses too much of an entity in it."""
    n_documents = float(texts.count())
    pmi_threshold = policy.max_disclosure * F.log(n_documents / F.col("n_entity"))
    # PMI is bounded by the form's information content, so more frequent forms can be pruned.
    may_disclose = F.log(n_documents / F.col("n_form")) >= pmi_threshold

    entities = store(_collect_entities(entity_texts))
    text_forms = entity_texts.select("key", _explode_forms(policy))
    max_entity_count = F.lit(
        entities.agg(F.max(F.array_max("entities.n_entity"))).first()[0] or 1
    )
    frequencies = _document_frequencies(texts, text_forms, policy).withColumn(
        "n_entity", max_entity_count
    )
    frequencies = store(frequencies.filter(may_disclose).drop("n_entity"))
    forms = text_forms.join(broadcast_if_small(frequencies), "form")
    forms = forms.groupBy("key").agg(
        F.collect_list(F.struct("form", "n_form")).alias("forms")
    )

    pairs = store(_entity_form_pairs(entities.join(forms, "key")).filter(may_disclose))
    pair_counts = pairs.groupBy("entity", "n_entity", "form", "n_form")
    pair_counts = pair_counts.agg(F.sum("copies").alias("n_both"))
    disclosing_pairs = pair_counts.filter(
        _smoothed_pmi(n_documents) > pmi_threshold
    ).select("entity", "form")
    return (
        semi_join(pairs, disclosing_pairs, ["entity", "form"])
        .select("key", "form")
        .distinct()
    )


def _entity_form_pairs(df: DataFrame) -> DataFrame:
    """Return the Cartesian product of ``entities`` and ``forms`` within each text."""
    blocks = F.transform(
        index_range(F.ceil(F.size("entities") / ENTITIES_PER_BLOCK).cast("int")),
        lambda i: F.slice("entities", i * ENTITIES_PER_BLOCK + 1, ENTITIES_PER_BLOCK),
    )
    by_block = df.select(
        "key", "copies", "forms", F.posexplode(blocks).alias("at", "block")
    )
    by_entity = by_block.repartition("key", "at").select(
        "key", "copies", "forms", F.inline("block")
    )
    return by_entity.select("key", "copies", "entity", "n_entity", F.inline("forms"))


def _smoothed_pmi(n_documents: float) -> Column:
    """Compute PMI from a probability-weighted mean of the observed ratio and the chance ratio of 1.

    The prior odds are even. The first co-occurrence only identifies the pair, and each further one
    multiplies the odds by the observed ratio.
    """
    ratio = F.col("n_both") / F.col("n_form") * (n_documents / F.col("n_entity"))
    weight = 1 / (1 + F.pow(ratio, 1 - F.col("n_both")))
    return F.log1p(weight * (ratio - 1))


def _document_frequencies(
    texts: DataFrame, candidates: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the document frequency ``n_form`` of each candidate ``form``, and possibly of others."""
    forms = prefilter_by_hash(
        texts.select(_explode_forms(policy)), candidates, F.xxhash64("form")
    )
    return forms.groupBy("form").agg(F.count("*").alias("n_form"))


def _build_term_replacements(
    entity_texts: DataFrame, disclosing_forms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Build a span per disclosing term occurrence, using the stem only if it is shorter and safe."""
    terms = entity_texts.select(
        "key", F.inline(find_spans(F.col("text"), TERM_DETECTOR))
    )
    terms = terms.withColumn("form", F.lower("value"))
    disclosing_forms = broadcast_if_small(disclosing_forms)
    disclosing_terms = semi_join(terms, disclosing_forms, ["key", "form"])
    disclosing_terms = disclosing_terms.withColumn("stem", _stem(F.col("form"), policy))
    stems = disclosing_forms.selectExpr("key", "form AS stem", "true AS stem_reveals")
    stem_is_safe = F.expr("stem_reveals IS NULL AND length(stem) <= length(form)")
    replacement = (
        F.when(stem_is_safe, F.col("stem"))
        .otherwise(REDACTION_MARKER)
        .alias("replacement")
    )
    with_stem_flags = lookup(disclosing_terms, stems, ["key", "stem"])
    return with_stem_flags.select("key", "kind", "start", "end", replacement)


def _drop_masked_terms(spans: DataFrame) -> DataFrame:
    """Drop terms inside a mention. Fully redact partial overlaps, whose stems could leak part of it."""
    is_mention = F.col("kind") != TERM_DETECTOR.kind
    text_window = Window.partitionBy("key")
    masked_to = F.max(F.when(is_mention, F.col("end")).otherwise(0)).over(
        text_window.orderBy("start")
    )
    masked_from = F.min(F.when(is_mention, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    with_bounds = spans.withColumns(
        {"masked_to": masked_to, "masked_from": masked_from}
    )
    overlaps = (F.col("start") < F.col("masked_to")) | (
        F.col("end") > F.col("masked_from")
    )
    replacement = F.when(~is_mention & overlaps, REDACTION_MARKER).otherwise(
        F.col("replacement")
    )
    extends_past_mask = F.col("end") > F.col("masked_to")
    return with_bounds.filter(is_mention | extends_past_mask).withColumn(
        "replacement", replacement
    )


def _collect_spans_by_text(
    entity_texts: DataFrame, term_spans: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    mentions = entity_texts.select("key", F.inline("mentions"))
    spans = mentions.select("key", "kind", "start", "end", placeholder).unionByName(
        term_spans
    )
    spans = _drop_masked_terms(spans)
    kinds = F.lit([detector.kind for detector in (*policy.detectors, TERM_DETECTOR)])
    span = F.struct("kind", "start", "end", "replacement").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(F.array_position(kinds, F.col("kind")), span))
    )
    return spans.groupBy("key").agg(sorted_spans["span"])
