"""Heuristic labeling functions for weak supervision of toxicity. Each one may be noisy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.terms import TermMatches, find_terms
from ledgerloom.llm.words import TokenizedTexts


@dataclass(frozen=True)
class LabelingFunction:
    """Votes if at least `min_words` distinct words match `terms`, or the RE2 `pattern` matches."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    says_toxic: bool = True
    min_words: int = 1


def make_lexicon_labeler(
    name: str, terms: str, says_toxic: bool = True
) -> LabelingFunction:
    """Build a labeling function from a space-separated string of terms."""
    return LabelingFunction(name, tuple(terms.split()), says_toxic=says_toxic)


# Common abusive words and phrases, plus a few signals of non-toxic text.
DEFAULT_LABELING_FUNCTIONS = (
    make_lexicon_labeler(
        "insults", "cretin dumbass idiot idiotic idiots imbecile moron morons stupid"
    ),
    make_lexicon_labeler(
        "contempt", "clown clowns lowlife loser losers pathetic worthless"
    ),
    make_lexicon_labeler(
        "disgust", "disgusting filth parasites scum scumbag subhuman trash vermin"
    ),
    make_lexicon_labeler(
        "profanity",
        "asshole bastard bitch bullshit cunt dickhead fuck fuck* shit shitty",
    ),
    make_lexicon_labeler(
        "german_abuse",
        "abschaum arschloch dummkopf hurensohn trottel vollidiot wichser",
    ),
    make_lexicon_labeler(
        "french_abuse", "abruti connard connasse crétin imbécile ordure salaud salope"
    ),
    make_lexicon_labeler(
        "spanish_abuse", "cabrón escoria estúpido gilipollas idiota imbécil pendejo"
    ),
    LabelingFunction(
        "personal_attack",
        pattern=r"(?i)\byou(?:'re| are)(?: such)?(?: an?| so)? (?:dumb|ugly|useless|joke|waste)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:kill|hurt|destroy|strangle) (?:you|yourself|your family)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|drop dead|nobody likes you)\b",
    ),
    LabelingFunction(
        "masked_abuse",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d[i1][o0]t|m0r0n)",
    ),
    make_lexicon_labeler(
        "courtesy",
        "thanks thank please sincerely danke merci gracias",
        says_toxic=False,
    ),
    LabelingFunction(
        "citation", pattern=r"\bet al\.|\bdoi:|\bISBN\b", says_toxic=False
    ),
)


def apply_labeling_functions(
    labelers: Sequence[LabelingFunction], texts: pa.Array, words: TokenizedTexts
) -> np.ndarray:
    """Return a boolean (text, labeler) vote matrix. `words` holds the texts' normalized words."""
    return compute_votes_from_hits(
        labelers, texts, find_terms(words, sorted(collect_lexicon_terms(labelers)))
    )


def collect_lexicon_terms(labelers: Sequence[LabelingFunction]) -> set[str]:
    """Return the union of the labeling functions' lexicon terms."""
    return {term for labeler in labelers for term in labeler.terms}


def compute_votes_from_hits(
    labelers: Sequence[LabelingFunction], texts: pa.Array, hits: TermMatches
) -> np.ndarray:
    """Compute the same matrix as `apply_labeling_functions` from precomputed term matches."""
    terms, text_indices, matched_terms, _ = hits
    term_to_index = {term: index for index, term in enumerate(terms)}
    votes = np.zeros((len(texts), len(labelers)), dtype=bool)
    for column, labeler in enumerate(labelers):
        in_lexicon = np.isin(
            matched_terms, [term_to_index[term] for term in labeler.terms]
        ).any(axis=1)
        votes[:, column] = (
            np.bincount(text_indices[in_lexicon], minlength=len(texts))
            >= labeler.min_words
        )
        if labeler.pattern:
            matches = pc.match_substring_regex(texts, labeler.pattern)
            votes[:, column] |= matches.to_numpy(zero_copy_only=False)
    return votes
