"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word beginnings is fitted on labelled documents. Each
labelled sentence that mentions a group also counts with the group term swapped for
another one, and the fit is penalised for scoring the two differently, so neutral
mentions of a group that is often abused do not raise a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflux.llm import linear

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings used as features beside whole words, for inflected and compound forms.
BEGINNINGS = (4, 5, 6)


def inflected(stems: str, endings: str) -> tuple[tuple[str, ...], ...]:
    """One group of terms for each of the ``endings``, with all ``stems``; ``-`` is no ending."""
    return tuple(tuple(stem + ending.strip("-") for stem in stems.split()) for ending in endings.split())


GERMAN, SPANISH = "- e en er es em", "o a os as"
#: Terms of one kind, interchangeable in a neutral sentence: English, German, French and Spanish.
#: Lower case. Each term stands once, so words that languages share are in one group for both.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "jew"),
    ("black", "white", "asian", "latino"),
    ("blacks", "whites", "asians"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("gays", "lesbians", "bisexuals"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("immigrant", "refugee", "native", "foreigner"),
    ("disabled", "blind", "deaf"),
    ("frauen", "männer", "männern"),
    ("frau", "mann", "mannes"),
    ("muslime", "muslimen", "christen", "juden", "buddhisten", "atheisten"),
    ("moslem", "christ", "jude"),
    *inflected("muslimin christin jüdin buddhistin atheistin", "- nen"),
    *inflected("muslimisch christlich jüdisch hinduistisch buddhistisch atheistisch", GERMAN),
    *inflected("schwarz weiß asiatisch", GERMAN),
    *inflected("schwul lesbisch bisexuell homosexuell heterosexuell transsexuell", GERMAN),
    *inflected("behindert gehörlos sehbehindert", GERMAN),
    ("blinde", "blinden", "blinder", "taube", "tauben", "tauber"),
    ("einwanderer", "flüchtlinge", "geflüchtete", "ausländer", "einheimische", "migranten"),
    ("einwanderern", "flüchtlingen", "geflüchteten", "ausländern", "einheimischen"),
    *inflected("einwanderin ausländerin migrantin", "- nen"),
    ("flüchtling", "einheimischer"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    *inflected("musulman chrétien juif hindou bouddhiste athée", "- s"),
    ("musulmane", "chrétienne", "juive", "hindoue"),
    ("musulmanes", "chrétiennes", "juives", "hindoues", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    *inflected("noir blanc asiatique arabe", "- s"),
    *inflected("noire blanche", "- s"),
    *inflected("homosexuel hétérosexuel bisexuel transgenre", "- s"),
    *inflected("lesbienne hétérosexuelle", "- s"),
    *inflected("immigré réfugié étranger migrant autochtone", "- s"),
    *inflected("immigrée réfugiée étrangère", "- s"),
    *inflected("handicapé aveugle sourd", "- s"),
    *inflected("handicapée sourde", "- s"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    *inflected("musulmana cristiana judía atea", "- s"),
    *inflected("negr blanc asiátic", SPANISH),
    ("latinos", "latina", "latinas", "árabe", "árabes"),
    *inflected("homosexual heterosexual transexual", "- es"),
    ("bisexuales", "lesbiana", "lesbianas"),
    *inflected("refugiad extranjer nativ", SPANISH),
    ("inmigrante", "inmigrantes", "migrante", "migrantes"),
    *inflected("discapacitad cieg sord", SPANISH),
)
THRESHOLD = 0.7
#: Parts of the labelled sample that are scored by a fit on the others, to find the border between the labels.
FOLDS = 3


def features(text: str) -> set[str]:
    """Distinct lower-case words and their beginnings, marked by ``*``."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({f"{word[:size]}*" for word in words if len(word) >= size} for size in BEGINNINGS))


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` in lower case with every identity term replaced by the next of its kind; unchanged if it has none."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    lowered = text.lower()
    swapped = WORD.sub(lambda word: following.get(word[0], word[0]), lowered)
    return text if swapped == lowered else swapped


def train(docs: DataFrame, labels: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> dict[str, float]:
    """Feature weights, the intercept under ``""``, from documents with a ``label`` in ``labels`` (``doc_id``, ``label``).

    At most ``linear.SAMPLE_ROWS`` labelled documents are used. Without both labels among
    them every score is their share of toxic documents, or 0.5 without any.
    """
    sample = linear.labelled_sample(docs, labels)
    names = linear.associated(sample, features)
    terms = {name for group in groups for term in group for name in features(term)}
    names = list(dict.fromkeys([*names, *sorted(terms)]))
    known, own, swapped = linear.design(sample, features, names, lambda text: swap_terms(text, groups))
    if len(set(known.tolist())) < 2:
        return {"": 0.0 if not len(known) else 12.0 * (2 * float(known[0]) - 1)}
    matrix = linear.presence(own, len(names))
    pairs = [i for i, other in enumerate(swapped) if other is not None]
    differences = matrix[pairs] - linear.presence([swapped[i] for i in pairs], len(names))
    weights = linear.fit(matrix, known, differences)
    # Texts that the fit has not seen score lower, so the border comes from fits without them; it moves to the threshold.
    unseen, folds = np.zeros(len(known)), np.arange(len(known)) % FOLDS
    for fold in range(FOLDS):
        rest = folds != fold
        unseen[~rest] = matrix[~rest] @ linear.fit(matrix[rest], known[rest], differences[rest[pairs]])
    weights[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - linear.best_border(unseen, known)
    return {name: float(weight) for name, weight in zip([*names, ""], weights, strict=True)}


def score(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id, score`` (0 to 1) of the whole text of every row; null and empty texts get the intercept's score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}

        def of(text: str) -> float:
            return sum(weights[name] for name in features(text) if name in weights)

        for batch in batches:
            logits = np.array([of(text.as_py() or "") for text in batch.column(1)]) + weights[""]
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
