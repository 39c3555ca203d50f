"""Fixed-size, semantic and hierarchical document chunking. All three are row-local and need no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.columns import let_bind, case_when, coalesce_array
from siftmill.functions.text import (
    has_text,
    paragraphs,
    sentences,
    strip,
    word_count,
    words,
)

MAX_CHUNK_WORDS = 1000
# Equivalent to 512 and 50 model tokens, assuming 0.75 words per token.
FIXED_WORDS, FIXED_OVERLAP = 384, 37
UNIT_SPLITTERS = {"sentence": sentences, "paragraph": paragraphs}
DOCUMENT_COLUMNS = ("source_path", "doc_type", "title")


def _chunk_id() -> Column:
    return F.concat("doc_id", F.lit("__chunk_"), "chunk_index").alias("chunk_id")


def _explode_chunks(documents: DataFrame, chunks: Column) -> DataFrame:
    """Explode the ``chunks`` array of structs into one row per chunk, with its IDs and document columns."""
    return documents.select(
        "doc_id", *DOCUMENT_COLUMNS, F.posexplode(chunks).alias("chunk_index", "chunk")
    ).select(
        "doc_id",
        "chunk_index",
        _chunk_id(),
        "chunk.*",
        *DOCUMENT_COLUMNS,
    )


def _pack_units(units: Column, max_words: int, separator: str) -> Column:
    """Greedily pack consecutive text units into chunks, as structs of (content, unit_count, word_count).

    The accumulator holds only offsets and counts; the text is concatenated once at the end.
    """

    def make_span(first: Column, unit_count: Column, num_words: Column) -> Column:
        return F.struct(
            first.alias("first"), unit_count.alias("units"), num_words.alias("words")
        )

    def make_state(closed: Column, current: Column) -> Column:
        return F.struct(closed.alias("closed"), current.alias("current"))

    def all_spans(acc: Column) -> Column:
        return F.array_append(acc.closed, acc.current)

    def add_unit(acc: Column, num_words: Column) -> Column:
        current = acc.current
        overflows = (current.units > 0) & (current.words + num_words > max_words)
        with_new_span = make_state(
            all_spans(acc),
            make_span(current.first + current.units, F.lit(1), num_words),
        )
        extended = make_state(
            acc.closed,
            make_span(current.first, current.units + 1, current.words + num_words),
        )
        return F.when(overflows, with_new_span).otherwise(extended)

    def build_chunks(texts: Column) -> Column:
        empty_spans = F.array().cast(
            "array<struct<first: int, units: int, words: int>>"
        )
        initial_state = make_state(empty_spans, make_span(F.lit(1), F.lit(0), F.lit(0)))
        spans = F.aggregate(
            F.transform(texts, word_count), initial_state, add_unit, all_spans
        )
        return F.transform(
            F.filter(spans, lambda span: span.units > 0),
            lambda span: F.struct(
                F.array_join(F.slice(texts, span.first, span.units), separator).alias(
                    "content"
                ),
                span.units.alias("unit_count"),
                span.words.alias("word_count"),
            ),
        )

    return let_bind(units, build_chunks)


def _split_fixed(size: int = FIXED_WORDS, overlap: int = FIXED_OVERLAP) -> Column:
    def sliding_windows(all_words: Column) -> Column:
        num_words = F.size(all_words)
        starts = F.sequence(
            F.lit(0),
            F.greatest(num_words - overlap - 1, F.lit(0)),
            F.lit(size - overlap),
        )
        return F.transform(
            F.when(num_words > 0, starts),
            lambda start: F.struct(
                F.array_join(F.slice(all_words, start + 1, size), " ").alias("content"),
                F.least(num_words - start, F.lit(size)).alias("word_count"),
            ),
        )

    return let_bind(words(F.col("content")), sliding_windows)


def chunk_fixed_size(
    documents: DataFrame, size: int = FIXED_WORDS, overlap: int = FIXED_OVERLAP
) -> DataFrame:
    """Split documents into chunks of up to ``size`` words, with ``overlap`` words shared by adjacent chunks."""
    if not 0 <= overlap < size:
        raise ValueError("overlap must be at least 0 and below size.")
    chunks = _explode_chunks(documents, _split_fixed(size, overlap))
    return chunks.withColumns(
        {"char_count": F.length("content"), "overlap": F.lit(overlap)}
    )


def _split_semantic(
    method: str = "sentence", max_words: int = MAX_CHUNK_WORDS
) -> Column:
    return _pack_units(UNIT_SPLITTERS[method](F.col("content")), max_words, " ")


def semantic_chunks(
    documents: DataFrame, method: str = "sentence", max_words: int = MAX_CHUNK_WORDS
) -> DataFrame:
    """Pack whole sentences or paragraphs into chunks of up to ``max_words``. A longer unit becomes its own chunk."""
    if method not in UNIT_SPLITTERS:
        raise ValueError(
            f"Unknown method {method!r}; choose from {list(UNIT_SPLITTERS)}."
        )
    return _explode_chunks(documents, _split_semantic(method, max_words))


def _split_sections(content: Column, headings: Column, keep_preamble: bool) -> Column:
    """Split content into (heading, text) structs, from each heading's first occurrence to the next listed heading's."""
    null_heading = F.lit(None).cast("string")

    def make_section(heading: Column, text: Column) -> Column:
        return F.struct(heading.alias("heading"), text.alias("text"))

    def split_at(starts: Column) -> Column:
        def extract_section(heading: Column, i: Column) -> Column:
            end = F.when(F.get(starts, i + 1) > 0, F.get(starts, i + 1)).otherwise(
                F.length(content) + 1
            )
            return F.when(
                starts[i] > 0,
                make_section(
                    heading, strip(F.substr(content, starts[i], end - starts[i]))
                ),
            )

        sections = F.array_compact(F.transform(headings, extract_section))
        preamble = F.left(
            content,
            F.coalesce(F.array_min(F.array_remove(starts, 0)) - 1, F.length(content)),
        )
        return (
            F.array_prepend(sections, make_section(null_heading, preamble))
            if keep_preamble
            else sections
        )

    single_section = F.array(make_section(null_heading, content))
    return F.when(F.size(headings) == 0, single_section).otherwise(
        let_bind(
            F.transform(headings, lambda heading: F.position(heading, content)),
            split_at,
        )
    )


def _split_hierarchical(
    max_words: int = MAX_CHUNK_WORDS, keep_preamble: bool = False
) -> Column:
    def chunk_section(section: Column) -> Column:
        def make_chunk(content: Column, num_words: Column) -> Column:
            heading = section.heading.alias("section_heading")
            return F.struct(
                heading, content.alias("content"), num_words.alias("word_count")
            )

        parts = _pack_units(paragraphs(section.text), max_words, "\n\n")
        return let_bind(
            word_count(section.text),
            lambda size: case_when(
                [
                    (
                        section.heading.isNotNull() & (size <= max_words),
                        F.array(make_chunk(section.text, size)),
                    )
                ],
                F.transform(
                    parts, lambda part: make_chunk(part.content, part.word_count)
                ),
            ),
        )

    def build_chunks(headings: Column) -> Column:
        return F.flatten(
            F.transform(
                _split_sections(F.col("content"), headings, keep_preamble),
                chunk_section,
            )
        )

    return F.when(
        has_text(F.col("content")),
        let_bind(coalesce_array(F.array_compact("metadata.sections")), build_chunks),
    )


def hierarchical_chunks(
    documents: DataFrame, max_words: int = MAX_CHUNK_WORDS, keep_preamble: bool = False
) -> DataFrame:
    """Split documents into one chunk per section, using the headings in ``metadata.sections``.

    Sections over ``max_words`` and documents without headings are packed by paragraph. A section is empty if the
    next listed heading occurs before its own. Text before the first heading is dropped unless ``keep_preamble`` is set.
    """
    return _explode_chunks(documents, _split_hierarchical(max_words, keep_preamble))


# Maps each strategy to its splitter and a function returning its strategy-specific metadata fields.
CHUNKERS = {
    "fixed": (_split_fixed, lambda chunk: {"overlap": F.lit(FIXED_OVERLAP)}),
    "semantic": (_split_semantic, lambda chunk: {"unit_count": chunk.unit_count}),
    "hierarchical": (
        _split_hierarchical,
        lambda chunk: {"section_heading": chunk.section_heading},
    ),
}
STRATEGIES = tuple(CHUNKERS)
DEFAULT_STRATEGY = "fixed"


def validate_strategies(strategies: Sequence[str]) -> None:
    if not strategies or set(strategies) - set(STRATEGIES):
        raise ValueError(
            f"Unknown strategy among {list(strategies)}; choose from {list(STRATEGIES)}."
        )


def to_passages(
    documents: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Chunk documents with several strategies in a single pass, into a common schema with a ``metadata`` struct."""
    validate_strategies(strategies)
    metadata_types = {
        "section_heading": "string",
        "overlap": "int",
        "unit_count": "int",
    }

    def build_passages(strategy: str) -> Column:
        splitter, get_metadata = CHUNKERS[strategy]

        def to_passage(chunk: Column, index: Column) -> Column:
            fields = {"strategy": F.lit(strategy), "chunk_index": index}
            fields |= {name: chunk[name] for name in ("content", "word_count")}
            fields |= {
                name: F.lit(None).cast(dtype) for name, dtype in metadata_types.items()
            } | get_metadata(chunk)
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return coalesce_array(F.transform(splitter(), to_passage))

    df = documents.select(
        "doc_id",
        *DOCUMENT_COLUMNS,
        F.inline(F.concat(*map(build_passages, dict.fromkeys(strategies)))),
    )
    metadata = F.struct(*DOCUMENT_COLUMNS, *metadata_types).alias("metadata")
    return df.select(
        "strategy",
        _chunk_id(),
        "doc_id",
        "chunk_index",
        "content",
        "word_count",
        metadata,
    )
