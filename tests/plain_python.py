"""Pure-Python reference implementations of the text rules and linear model, used to verify Spark."""

import math
import re
import unicodedata
from collections import Counter

from starsift.functions.labels import CLASSES
from starsift.functions.spam import PHRASES, RULE_SETS


def clean(text: str | None) -> str:
    result = (text or "").lower()
    for pattern in (r"<[^>]+>", r"https?://\S+", r"www\.\S+"):
        result = re.sub(pattern, " ", result)
    ascii_text = "".join(filter(str.isascii, unicodedata.normalize("NFD", result)))
    return " ".join(re.findall("[a-z]+", ascii_text))


def style_features(text: str | None) -> tuple:
    text = text or ""
    categories = [unicodedata.category(character) for character in text]
    letter_count = sum(category[0] == "L" for category in categories)
    has_url = re.search(r"(?i)https?://|www\.", text) is not None
    uppercase_ratio = categories.count("Lu") / max(letter_count, 1)
    return len(text), len(text.split()), text.count("!"), uppercase_ratio, int(has_url)


def is_spam(text: str | None, verified: bool | None, rule_set: str) -> bool:
    text = text or ""
    phrases = (
        phrase for rule in RULE_SETS[rule_set] for phrase in PHRASES.get(rule, ())
    )
    patterns = [*map(re.escape, phrases), r"\$\d", "[a-z]{10}"]
    matches = (re.search(pattern, text, re.IGNORECASE) for pattern in patterns)
    return verified is False and (len(text.strip()) < 20 or any(matches))


def tokens(text: str | None) -> list[str]:
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    return re.findall(
        r"\w\w+", "".join(c for c in decomposed if not unicodedata.combining(c))
    )


def terms(text: str | None) -> Counter:
    words = tokens(text)
    return Counter(
        words + [" ".join(bigram) for bigram in zip(words, words[1:], strict=False)]
    )


class LinearModel:
    def __init__(self, model_terms: list[dict]):
        self.idf = {row["term"]: row["idf"] for row in model_terms}
        self.coefficients = {
            row["term"]: [row[f"w_{label.lower()}"] for label in CLASSES]
            for row in model_terms
        }

    def contributions(self, text: str | None, label: str) -> dict[str, float]:
        known_terms = (item for item in terms(text).items() if item[0] in self.idf)
        tfidf = {
            term: (1 + math.log(count)) * self.idf[term] for term, count in known_terms
        }
        norm = math.hypot(*tfidf.values())
        class_index = CLASSES.index(label)
        return {
            term: value / norm * self.coefficients[term][class_index]
            for term, value in tfidf.items()
        }

    def predict(self, text: str | None) -> tuple:
        """Return the predicted class, its confidence and the four class probabilities."""
        exp_logits = [
            math.exp(bias + sum(self.contributions(text, label).values()))
            for label, bias in zip(CLASSES, self.coefficients["<bias>"], strict=True)
        ]
        probabilities = [value / sum(exp_logits) for value in exp_logits]
        confidence = max(probabilities)
        return CLASSES[probabilities.index(confidence)], confidence, *probabilities

    def serve(self, text: str, verified: bool | None) -> tuple:
        if is_spam(text, verified, "serving"):
            return "SPAM", 1.0, 0.0, 0.0, 0.0, 1.0
        return self.predict(text)
