"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get a positive score: the probability that words of that kind are content. Tags get a negative score: the log
probability of appearing inside the content, which is near zero for paragraph and emphasis tags and strongly negative
for the tags that surround an article. A single linear scan finds the span with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import markup
from tillhouse.llm.batches import Columns, annotate, map_batches
from tillhouse.llm.corpus import text_or_empty

# Smoothing priors, which also cover tokens unseen in training. Each prior carries the weight of this many tokens.
_PRIOR_TOKENS = 4
_PRIOR_OF_ZONE = {markup.MAIN: 0.999, markup.REST: 0.001}
_PRIOR_OF_KIND = {
    markup.WORDS: 0.9,
    markup.LINK_WORDS: 0.3,
    **dict.fromkeys(
        "p br h1 h2 h3 h4 blockquote pre b i u em strong code sub sup".split(), 0.9
    ),
    **dict.fromkeys("a img span li ol ul td th tr".split(), 0.5),
}
_PRIOR_OF_OTHER_TAGS = 0.02


class TokenWeights:
    """Token scores by page zone and token kind. The set of kinds is fixed, so the model stays small."""

    def __init__(self, counts: Mapping[tuple[str, str], tuple[int, int]]):
        """``counts`` maps (zone, kind) to the labelled token counts (inside the content, total)."""
        self._counts = counts
        self._weights: dict[tuple[str, str], float] = {}

    def weight(self, zone: str, kind: str) -> float:
        if (zone, kind) not in self._weights:
            prior = _PRIOR_OF_ZONE.get(zone) or _PRIOR_OF_KIND.get(
                kind.strip("</>"), _PRIOR_OF_OTHER_TAGS
            )
            inside, total = self._counts.get((zone, kind), (0, 0))
            prob = (inside + _PRIOR_TOKENS * prior) / (total + _PRIOR_TOKENS)
            self._weights[zone, kind] = (
                prob if kind in (markup.WORDS, markup.LINK_WORDS) else math.log(prob)
            )
        return self._weights[zone, kind]


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return the pages whose markup identifies the main content, with its text as the weak label ``main_text``."""

    def label_batch(texts: pa.Array) -> Columns:
        spans = (
            [token for token in markup.tokenize(page) if token.zone == markup.MAIN]
            for page in texts.to_pylist()
        )
        return {"main_text": [markup.render(tokens) for tokens in spans]}

    return annotate(pages, label_batch, "main_text string", "html").filter(
        "main_text <> ''"
    )


def train_token_weights(pages: DataFrame) -> TokenWeights:
    """Fit weights from the ``html`` token counts inside and outside ``main_text``. Null labels are skipped."""
    pages = pages.filter("main_text IS NOT NULL").select(
        *(text_or_empty(c).alias(c) for c in ("html", "main_text"))
    )
    counts = map_batches(
        pages, _count_tokens, "zone string, kind string, inside long, total long"
    )
    rows = counts.groupBy("zone", "kind").agg(F.sum("inside"), F.sum("total")).collect()
    return TokenWeights(
        {(zone, kind): (inside, total) for zone, kind, inside, total in rows}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add ``text``: the highest-scoring span of ``html``, one block per line, with HTML entities decoded.

    Menus, ads, comments and other boilerplate identified by markup are dropped even inside that span. Null and
    boilerplate-only pages produce an empty string. Ties go to the earliest span.
    """

    def extract(page: str) -> str:
        tokens = markup.tokenize(page)
        start, end = find_max_subarray(
            token.count * weights.weight(token.zone, token.kind) for token in tokens
        )
        return markup.render(tokens[start:end])

    return annotate(
        pages,
        lambda texts: {"text": [extract(page) for page in texts.to_pylist()]},
        "text string",
        "html",
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return [start, end) of the maximum subarray (Kadane's algorithm), or an empty range if no score is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_span = running_sum, (start, end)
    return best_span


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    inside_counts, total_counts = Counter(), Counter()
    for batch in batches:
        for page, main_text in zip(batch["html"], batch["main_text"]):
            for key, count, is_content in _labelled_tokens(
                page.as_py(), main_text.as_py()
            ):
                inside_counts[key] += count * is_content
                total_counts[key] += count
    yield {
        "zone": [zone for zone, _ in total_counts],
        "kind": [kind for _, kind in total_counts],
        "inside": [inside_counts[key] for key in total_counts],
        "total": list(total_counts.values()),
    }


def _labelled_tokens(
    page: str, main_text: str
) -> Iterator[tuple[tuple[str, str], int, bool]]:
    """Yield ((zone, kind), count, is_content) per token: once as ``UNMARKED``, and again in its zone if it has one."""
    tokens = markup.tokenize(page)
    lines = set(main_text.split("\n"))
    content_spans = [
        (first, last)
        for first, last, text in markup.iter_blocks(tokens)
        if text in lines
    ]
    first, last = (
        (content_spans[0][0], content_spans[-1][1]) if content_spans else (0, -1)
    )
    word_indices = [i for i, token in enumerate(tokens) if token.n_words]
    prev_word_index = max((i for i in word_indices if i < first), default=-1)
    next_word_index = min((i for i in word_indices if i > last), default=len(tokens))
    for i, token in enumerate(tokens):
        yield (markup.UNMARKED, token.kind), token.count, first <= i <= last
        if token.zone == markup.MAIN:
            # Count the opening tags of the first block and the closing tags of the last block as content.
            yield (
                token.zone,
                token.kind,
            ), token.count, prev_word_index < i < next_word_index
        elif token.zone == markup.REST:
            yield (token.zone, token.kind), token.count, first <= i <= last
