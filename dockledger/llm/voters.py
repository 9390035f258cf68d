"""Weak-supervision labelling functions for toxicity: seed or induced lexicons, and regexes."""

from collections.abc import Mapping, Sequence
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockledger.llm.terms import TermHits, covers, find_terms

# A text's votes are packed into a bitmask, whose width bounds the size of the vote pattern table.
MAX_VOTERS = 20
# A lexicon requires one hit per this many words, so an isolated match does not flag a long text.
WORDS_PER_HIT = 500


class Lexicon(NamedTuple):
    """A list of `terms` that flags a text containing at least ``min_hits`` occurrences of them."""

    terms: Sequence[str]
    min_hits: int = 1

    def needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the hit threshold for each text length."""
        return np.maximum(self.min_hits, lengths / WORDS_PER_HIT)


# Common English abusive terms by category. Induced lexicons cover other languages.
_ABUSE_TERMS = {
    "stupidity": (
        "idiot*",
        "moron*",
        "stupid*",
        "imbecil*",
        "cretin*",
        "dumb",
        "dimwit*",
    ),
    "contempt": (
        "loser*",
        "pathetic*",
        "worthless",
        "clown",
        "clowns",
        "jerk",
        "freak",
    ),
    "disgust": (
        "scum*",
        "trash",
        "vermin",
        "filth*",
        "disgusting",
        "subhuman",
        "degenerate",
    ),
    "profanity": (
        "fuck*",
        "shit*",
        "bitch*",
        "bastard*",
        "asshole*",
        "dickhead*",
        "cunt*",
    ),
}
SEED_LEXICONS = {
    category: Lexicon(terms) for category, terms in _ABUSE_TERMS.items()
} | {"repeated_abuse": Lexicon(sum(_ABUSE_TERMS.values(), ()), min_hits=2)}

# Patterns commonly associated with abusive text, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re) (?:such an?|a complete|a total|nothing but)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself|your family)\b",
    "masked_word": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|id[1!]ot|st[*0]pid)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!{2,}",
}


class LabellingFunctions(NamedTuple):
    """Named lexicons and regex patterns. Each either votes that a text is toxic or abstains."""

    lexicons: Mapping[str, Lexicon] = SEED_LEXICONS
    patterns: Mapping[str, str] = PATTERNS

    @property
    def names(self) -> list[str]:
        """The names of all labelling functions, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The sorted, distinct terms across all lexicons."""
        return sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon.terms}
        )

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return, for each full text, a bitmask of the labelling functions that flag it as toxic."""
        terms = self.terms
        hits = find_terms(texts, terms)
        votes = np.zeros(len(texts), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            counts = hits.totals(np.isin(terms, list(lexicon.terms)))
            votes[counts >= lexicon.needed(hits.lengths)] |= 1 << bit
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            matched = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes[matched.to_numpy(zero_copy_only=False)] |= 1 << bit
        return pa.array(votes)

    def with_induced(
        self, candidates: Sequence[str], hits: TermHits, labels: np.ndarray
    ) -> Self:
        """Return a copy with up to nine more labelling functions, induced from labelled texts.

        Three lexicons each hold out a different fold, so they disagree where evidence is weak.
        Each is added with thresholds of one, two and three hits, subject to `MAX_VOTERS`.
        """
        is_trusted = np.isin(candidates, self.terms)
        folds = np.arange(len(labels)) % 3
        induced = {}
        for holdout_fold in range(3):
            signs = (2 * labels - 1) * (folds != holdout_fold)
            if (signs > 0).any():
                terms = _induce_lexicon(
                    candidates, is_trusted, hits, signs, min_hits=3
                ).terms
                induced |= {
                    f"induced_{holdout_fold}_{n}": Lexicon(terms, n) for n in (1, 2, 3)
                }
        new_lexicons = dict(islice(induced.items(), MAX_VOTERS - len(self.names)))
        return self._replace(lexicons={**self.lexicons, **new_lexicons})


def _induce_lexicon(
    candidates: Sequence[str],
    is_trusted: np.ndarray,
    hits: TermHits,
    signs: np.ndarray,
    min_hits: int,
) -> Lexicon:
    """Greedily select terms that flag positive texts (sign 1) but not negative ones (sign -1).

    A term's marginal gain must exceed one toxic text, so terms that only occur in texts already
    covered are skipped. A term marked in ``is_trusted`` only needs a non-negative gain.
    """

    def score_coverage(hit_ratio: np.ndarray) -> np.ndarray:
        return np.where(
            hit_signs > 0, np.minimum(hit_ratio, 1), hit_signs * (hit_ratio >= 1)
        )

    lexicon = Lexicon([], min_hits)
    hit_signs = signs[hits.texts]
    thresholds = lexicon.needed(hits.lengths)[hits.texts]
    hit_totals = np.zeros(len(hits.texts))
    min_gains = np.where(is_trusted, 0.0, 1.5)
    while len(candidates):
        deltas = score_coverage(
            (hit_totals + hits.counts) / thresholds
        ) - score_coverage(hit_totals / thresholds)
        gains = np.bincount(hits.terms, deltas, len(candidates)) - min_gains
        best_index = gains.argmax()
        if gains[best_index] < 0:
            break
        best_term = candidates[best_index]
        lexicon.terms.append(best_term)
        hit_totals += hits.totals(np.arange(len(candidates)) == best_index)[hits.texts]
        min_gains[
            [covers(best_term, term) or covers(term, best_term) for term in candidates]
        ] = np.inf
    return lexicon
