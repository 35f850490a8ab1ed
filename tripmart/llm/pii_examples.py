"""Generate weakly supervised training data for the PII tagger from an unlabelled corpus.

Corpus excerpts are labelled with the regex patterns. To help the tagger generalize beyond them,
matches are also rewritten in formats the patterns miss, and replaced with non-PII numbers as
negative examples.
"""

import math
import random
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tripmart.llm.batches import Batches, slice_batches, map_batches
from tripmart.llm.documents import text_hash, text_or_empty
from tripmart.llm.pii import SPANS_TYPE, TRAINING_WIDTH
from tripmart.llm.pii_patterns import Span, find_pattern_matches

# Number format templates, where # is a placeholder for any digit.
_ALTERNATE_FORMATS = {
    "ip": ("#.#.#.#", "##.#.##.###", "###.###.#.##"),
    "card": ("#### #### #### ####", "####-####-####-####", "#### ###### #####"),
    "phone": ("(###) ###-####", "###-###-####", "+## ## #### ####", "+###########"),
}
_NON_PII_FORMATS = (
    *(
        "####",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-####",
        "(####)",
    ),
    *(
        "##",
        "######",
        "########",
        "#,###,###",
        "###.##",
        "#.##.#",
        "+#.#%",
        "## - ##",
        "# ## #",
    ),
)
_AT_SIGN_VARIANTS = (" [at] ", "[at]", " (at) ", "(at)", " @ ")

# Fraction of texts that also contribute an excerpt from a random position.
_PLAIN_SHARE = 0.1


def label_by_patterns(docs: DataFrame, sample_size: int = 20_000) -> DataFrame:
    """Return ``text`` and ``spans`` rows from about ``sample_size`` documents, sampled by hash."""

    def label_batches(batches: Batches) -> Iterator:
        for batch in slice_batches(batches, "text"):
            if examples := [
                e
                for text in batch["text"].to_pylist()
                for e in _generate_examples(text)
            ]:
                yield zip(*examples)

    n_buckets = max(math.ceil(docs.count() / sample_size), 1)
    sample = docs.filter(xxhash64("doc_id", text_hash()) % n_buckets == 0)
    sample = sample.select(text_or_empty().alias("text"))
    return map_batches(sample, label_batches, f"text string, spans {SPANS_TYPE}")


def _generate_examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Yield labelled excerpts. Invalid matches are labelled too, as the tagger learns formats."""
    rng = random.Random(text)
    matches = [span for span, _ in find_pattern_matches(text)]

    def build_excerpt(
        start: int, end: int, replacement: str = "", kind: str | None = None
    ):
        """Return an excerpt and its spans, with ``replacement`` in place of ``text[start:end]``."""
        context_chars = max(TRAINING_WIDTH - len(replacement), 0)
        left_chars = rng.randint(0, context_chars)
        excerpt_start = max(start - left_chars, 0)
        excerpt_end = end + context_chars - left_chars
        excerpt = text[excerpt_start:start] + replacement + text[end:excerpt_end]
        spans = (
            [
                Span(
                    kind,
                    start - excerpt_start,
                    start - excerpt_start + len(replacement),
                )
            ]
            if kind
            else []
        )
        for other in matches:
            if (
                other.end > excerpt_start
                and other.start < excerpt_end
                and other[1:] != (start, end)
            ):
                shift = (
                    len(replacement) - end + start if other.start >= end else 0
                ) - excerpt_start
                spans.append(
                    Span(other.kind, max(other.start + shift, 0), other.end + shift)
                )
        return excerpt, spans

    if rng.random() < _PLAIN_SHARE:
        yield build_excerpt(pos := rng.randint(0, len(text)), pos)
    if number_starts := [number.start() for number in re.finditer(r"[0-9]+", text)]:
        yield build_excerpt(pos := rng.choice(number_starts), pos)
    for kind, start, end in {span.kind: span for span in matches}.values():
        yield build_excerpt(start, end, text[start:end], kind)
        yield build_excerpt(
            start, end, _generate_variant(kind, text[start:end], rng), kind
        )
        yield build_excerpt(
            start, end, _fill_random_digits(rng.choice(_NON_PII_FORMATS), rng)
        )


def _generate_variant(kind: str, value: str, rng: random.Random) -> str:
    if kind == "email":
        local_part, _, domain = value.partition("@")
        local_part = rng.choice(
            [local_part, local_part.partition(".")[0], re.sub("[0-9]", "e", local_part)]
        )
        domain = rng.choice([domain, ".".join(domain.split(".")[-2:])])
        return local_part + rng.choice(_AT_SIGN_VARIANTS) + domain
    return _fill_random_digits(rng.choice(_ALTERNATE_FORMATS[kind]), rng)


def _fill_random_digits(template: str, rng: random.Random) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), template)
