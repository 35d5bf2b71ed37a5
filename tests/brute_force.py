"""Brute-force reference implementations in plain Python, used to verify the library's results."""

import re
from collections import Counter
from fractions import Fraction

from aisleseat.functions.stop_words import ENGLISH_STOP_WORDS, TOPIC_STOP_WORDS
from aisleseat.sources.tables import LABELLED_POSTS

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def words(text):
    tokens = re.split(r"\W", text.lower(), flags=re.ASCII)
    return [token for token in tokens if token and token not in ENGLISH_STOP_WORDS]


def terms(text):
    tokens = re.split(r"\s", text.lower(), flags=re.ASCII)
    return [
        t for t in tokens if len(t) >= 4 and t.isalpha() and t not in TOPIC_STOP_WORDS
    ]


def murmur3(data, seed=42):
    """Return the standard x86 32-bit MurmurHash3 of ``data`` as a signed integer."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def bucket(word, buckets=1000):
    return murmur3(word.encode()) % buckets


def bucket_counts(text):
    return Counter(map(bucket, words(text)))


def csv_records(text):
    """Parse CSV text character by character into ``(fields, has_unclosed_quote)`` tuples."""
    records = []
    fields = [""]
    in_quotes = False
    in_record = False
    pos = 0
    while pos < len(text):
        lookahead, step = text[pos : pos + 2], 1
        if not in_quotes and (lookahead[0] == "\n" or lookahead == "\r\n"):
            records += [(fields, False)] * in_record
            fields, in_record, pos = [""], False, pos + 1
            continue
        if in_quotes and lookahead == '""':
            fields[-1] += '"'
            step = 2
        elif lookahead[0] == '"':
            in_quotes = not in_quotes
        elif lookahead[0] == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += lookahead[0]
        in_record, pos = True, pos + step
    return records + [(fields, in_quotes)] * in_record


def accepted_posts(text):
    """Return the valid records of a post export as dicts with parsed numeric fields."""
    records = csv_records(text)
    if not records or records[0] != (LABELLED_POSTS.names, False):
        return []
    posts = []
    for fields, has_unclosed_quote in records[1:]:
        post = {
            name: field or None for name, field in zip(LABELLED_POSTS.names, fields)
        }
        if (
            not has_unclosed_quote
            and len(fields) == 15
            and post["tweet_id"]
            and _parse_numeric_fields(post)
        ):
            posts.append(post)
    return posts


def _parse_numeric_fields(post):
    for name, bits in [("tweet_id", 63), ("retweet_count", 31)]:
        if post[name] is not None:
            if not re.fullmatch("[0-9]+", post[name]) or int(post[name]) >= 2**bits:
                return False
            post[name] = int(post[name])
    for name in ("airline_sentiment_confidence", "negativereason_confidence"):
        if post[name] is not None:
            if not DECIMAL.fullmatch(post[name]):
                return False
            post[name] = float(post[name])
    return True


def itemsets(baskets, min_support, min_count=1):
    """Return the count of each frequent itemset, keyed by its sorted tuple of items."""
    baskets = [set(basket) for basket in baskets]
    threshold = max(Fraction(str(min_support)) * len(baskets), min_count)
    frequent_itemsets, level = {}, [()]
    while level:
        counts = Counter(
            (*prefix, item)
            for prefix in level
            for basket in baskets
            if basket.issuperset(prefix)
            for item in basket
            if not prefix or item > prefix[-1]
        )
        level = [itemset for itemset, count in counts.items() if count >= threshold]
        frequent_itemsets.update((itemset, counts[itemset]) for itemset in level)
    return frequent_itemsets


def auc(scores_and_labels):
    """Compute ROC AUC from ``(score, is_positive)`` tuples by pairwise comparison."""
    positives = [score for score, is_positive in scores_and_labels if is_positive]
    negatives = [score for score, is_positive in scores_and_labels if not is_positive]
    pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None
