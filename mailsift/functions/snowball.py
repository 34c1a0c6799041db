"""The Snowball English ("Porter2") stemmer for one lower-case word.

Written from the published Snowball description of the English stemmer:
regions R1 and R2, the exceptional forms, and steps 0 to 5, where each step
takes the longest matching suffix and applies it only if its condition holds.
A per-token helper for the corpus job in :mod:`mailsift.operators.stemming`.
Pure Python, no imports.
"""

from __future__ import annotations

VOWELS = "aeiouy"
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = "cdeghkmnrt"
# Words with a fixed stem, and words left as they are.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos", "bias": "bias",
    "andes": "andes",
}
AFTER_STEP1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}
R1_PREFIXES = ("gener", "commun", "arsen")

STEP2 = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent", "izer": "ize",
    "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate", "alism": "al", "aliti": "al",
    "alli": "al", "fulness": "ful", "ousli": "ous", "ousness": "ous", "iveness": "ive", "iviti": "ive",
    "biliti": "ble", "bli": "ble", "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}
STEP3 = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic", "ical": "ic",
    "ful": "", "ness": "", "ative": "",
}
STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ism", "ate",
         "iti", "ous", "ive", "ize", "ion")


def _is_vowel(c: str) -> bool:
    return c in VOWELS


def _region(w: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, from ``start``; len(w) if none."""
    for i in range(start + 1, len(w)):
        if not _is_vowel(w[i]) and _is_vowel(w[i - 1]):
            return i + 1
    return len(w)


def _short_syllable_end(w: str) -> bool:
    n = len(w)
    if n == 2:
        return _is_vowel(w[0]) and not _is_vowel(w[1])
    return (n >= 3 and not _is_vowel(w[-3]) and _is_vowel(w[-2]) and not _is_vowel(w[-1])
            and w[-1] not in "wxY")


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def stem(word: str) -> str:
    if len(word) <= 2:
        return word
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    w = word.lstrip("'")
    # y at the start or after a vowel is a consonant: mark it Y
    chars = list(w)
    for i, c in enumerate(chars):
        if c == "y" and (i == 0 or _is_vowel(chars[i - 1])):
            chars[i] = "Y"
    w = "".join(chars)
    p1 = next((len(p) for p in R1_PREFIXES if w.startswith(p)), None)
    if p1 is None:
        p1 = _region(w, 0)
    p2 = _region(w, p1)

    # step 0
    s = _longest(w, ("'s'", "'s", "'"))
    if s:
        w = w[: -len(s)]
    # step 1a
    s = _longest(w, ("sses", "ied", "ies", "s", "us", "ss"))
    if s == "sses":
        w = w[:-2]
    elif s in ("ied", "ies"):
        w = w[:-3] + ("i" if len(w) > 4 else "ie")
    elif s == "s":
        if any(_is_vowel(c) for c in w[:-2]):
            w = w[:-1]
    if w in AFTER_STEP1A:
        return w
    # step 1b
    s = _longest(w, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if s in ("eed", "eedly"):
        if len(w) - len(s) >= p1:
            w = w[: -len(s)] + "ee"
    elif s:
        base = w[: -len(s)]
        if any(_is_vowel(c) for c in base):
            w = base
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(DOUBLES):
                w = w[:-1]
            elif _short_syllable_end(w) and p1 >= len(w):
                w += "e"
    # step 1c
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        w = w[:-1] + "i"
    # step 2
    s = _longest(w, STEP2)
    if s and len(w) - len(s) >= p1:
        if s == "ogi":
            if w[:-3].endswith("l"):
                w = w[:-3] + "og"
        elif s == "li":
            if len(w) >= 3 and w[-3] in LI_ENDINGS:
                w = w[:-2]
        else:
            w = w[: -len(s)] + STEP2[s]
    # step 3
    s = _longest(w, STEP3)
    if s and len(w) - len(s) >= p1:
        if s == "ative":
            if len(w) - len(s) >= p2:
                w = w[: -len(s)]
        else:
            w = w[: -len(s)] + STEP3[s]
    # step 4
    s = _longest(w, STEP4)
    if s and len(w) - len(s) >= p2:
        if s == "ion":
            if len(w) >= 4 and w[-4] in "st":
                w = w[:-3]
        else:
            w = w[: -len(s)]
    # step 5
    if w.endswith("e"):
        pos = len(w) - 1
        if pos >= p2 or (pos >= p1 and not _short_syllable_end(w[:-1])):
            w = w[:-1]
    elif w.endswith("l"):
        if len(w) - 1 >= p2 and w[:-1].endswith("l"):
            w = w[:-1]
    return w.replace("Y", "y")
