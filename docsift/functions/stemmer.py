"""The Snowball English (Porter2) stemmer, as a small per-word helper.

It runs inside the vocabulary job (:func:`docsift.operators.lexical.stem_vocabulary`),
once per distinct word of a corpus, in Arrow batches.  The whole token is stemmed:
characters that are not letters (digits, punctuation) are kept and count as
non-vowels, so ``revenues`` becomes ``revenu`` and ``2020?`` stays ``2020?``.

Written from the published description of the algorithm (Porter, "Snowball: A
language for stemming algorithms"), in its revision before Snowball 3.0, which added
further exceptions.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
VALID_LI = frozenset("cdeghkmnrt")

# Words with a fixed stem, and words left unchanged.
EXCEPTIONAL = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left unchanged once step 1a has run.
EXCEPTIONAL_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"])
# Prefixes whose end marks the start of region R1.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("abli", "able"), ("entli", "ent"), ("ization", "ize"), ("izer", "ize"),
    ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("aliti", "al"), ("alli", "al"),
    ("fulness", "ful"), ("ousness", "ous"), ("ousli", "ous"), ("iveness", "ive"),
    ("iviti", "ive"), ("biliti", "ble"), ("bli", "ble"), ("ogi", "og"), ("fulli", "ful"),
    ("lessli", "less"), ("li", ""),
]
STEP3 = [
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
    ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""), ("ative", ""),
]
STEP4 = ["ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
         "iti", "ous", "ive", "ize", "ion", "al", "er", "ic"]


def _longest(word: str, table):
    best = None
    for entry in table:
        suffix = entry[0] if isinstance(entry, tuple) else entry
        if word.endswith(suffix) and (best is None or len(suffix) > len(best[0])):
            best = entry if isinstance(entry, tuple) else (entry, "")
    return best


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _after_vowel_consonant(w: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel at or after ``start``."""
    for i in range(start + 1, len(w)):
        if not _is_vowel(w[i]) and _is_vowel(w[i - 1]):
            return i + 1
    return len(w)


def _regions(w: str) -> tuple[int, int]:
    """Start positions of the regions R1 and R2."""
    r1 = next((len(p) for p in R1_PREFIXES if w.startswith(p)), None)
    if r1 is None:
        r1 = _after_vowel_consonant(w, 0)
    return r1, _after_vowel_consonant(w, r1)


def _ends_short_syllable(w: str) -> bool:
    n = len(w)
    if n >= 3 and not _is_vowel(w[-3]) and _is_vowel(w[-2]) and not _is_vowel(w[-1]) \
            and w[-1] not in "wxY":
        return True
    return n == 2 and _is_vowel(w[0]) and not _is_vowel(w[1])


def _is_short(w: str, r1: int) -> bool:
    return r1 >= len(w) and _ends_short_syllable(w)


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ied") or w.endswith("ies"):
        return w[:-2] if len(w) > 4 else w[:-1]
    if w.endswith("us") or w.endswith("ss"):
        return w
    if w.endswith("s"):
        if any(_is_vowel(c) for c in w[:-2]):
            return w[:-1]
    return w


def _step1b(w: str, r1: int) -> str:
    hit = _longest(w, ["eedly", "ingly", "edly", "eed", "ing", "ed"])
    if hit is None:
        return w
    suffix = hit[0]
    stem = w[: -len(suffix)]
    if suffix in ("eed", "eedly"):
        if len(stem) >= r1:
            return stem + "ee"
        return w
    if not any(_is_vowel(c) for c in stem):
        return w
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(DOUBLES):
        return stem[:-1]
    if _is_short(stem, r1):
        return stem + "e"
    return stem


def _step1c(w: str) -> str:
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        return w[:-1] + "i"
    return w


def _step2(w: str, r1: int) -> str:
    hit = _longest(w, STEP2)
    if hit is None:
        return w
    suffix, repl = hit
    stem = w[: -len(suffix)]
    if len(stem) < r1:
        return w
    if suffix == "ogi":
        return stem + "og" if stem.endswith("l") else w
    if suffix == "li":
        return stem if stem and stem[-1] in VALID_LI else w
    return stem + repl


def _step3(w: str, r1: int, r2: int) -> str:
    hit = _longest(w, STEP3)
    if hit is None:
        return w
    suffix, repl = hit
    stem = w[: -len(suffix)]
    if len(stem) < r1:
        return w
    if suffix == "ative":
        return stem if len(stem) >= r2 else w
    return stem + repl


def _step4(w: str, r2: int) -> str:
    hit = _longest(w, STEP4)
    if hit is None:
        return w
    suffix = hit[0]
    stem = w[: -len(suffix)]
    if len(stem) < r2:
        return w
    if suffix == "ion":
        return stem if stem.endswith(("s", "t")) else w
    return stem


def _step5(w: str, r1: int, r2: int) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        if len(stem) >= r2 or (len(stem) >= r1 and not _ends_short_syllable(stem)):
            return stem
        return w
    if w.endswith("l") and len(w) - 1 >= r2 and w[:-1].endswith("l"):
        return w[:-1]
    return w


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Porter2 stem of one lower-case word."""
    if word in EXCEPTIONAL:
        return EXCEPTIONAL[word]
    if len(word) < 3:
        return word
    w = word[1:] if word.startswith("'") else word
    # Mark consonant y: an initial y, and y after a vowel.
    chars = list(w)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _regions(w)
    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if w.endswith(suffix):
            w = w[: -len(suffix)]
            break
    w = _step1a(w)
    if w in EXCEPTIONAL_AFTER_1A:
        return w
    w = _step1b(w, r1)
    w = _step1c(w)
    w = _step2(w, r1)
    w = _step3(w, r1, r2)
    w = _step4(w, r2)
    w = _step5(w, r1, r2)
    return w.replace("Y", "y")
