"""Brute-force reference implementations that compute the expected results of the corpus operators."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

SPACES = " \t\n\v\f\r"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(f"[^{SPACES}]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def deduplicate_lines(texts, min_chars=20, min_docs=3):
    """Deduplicate lines across documents and return {doc_id: (line count, dropped line count, remaining text)}."""
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    docs_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            docs_by_line[lower_ascii(line.strip(SPACES))].add(doc_id)

    def should_keep(doc_id, line):
        key = lower_ascii(line.strip(SPACES))
        return (
            len(key) < min_chars
            or len(docs_by_line[key]) < min_docs
            or doc_id == max(docs_by_line[key])
        )

    deduped = {
        doc_id: [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in lines_by_doc.items()
    }
    return {
        doc_id: (
            len(lines_by_doc[doc_id]),
            len(lines_by_doc[doc_id]) - len(lines),
            "\n".join(lines),
        )
        for doc_id, lines in deduped.items()
    }


def find_connected_components(texts, width, threshold):
    """Cluster by Jaccard similarity and return {doc_id: (shingle count, minimum ID in its component, degree)}."""
    shingles = {}
    for doc_id, text in texts.items():
        doc_words = words(lower_ascii(text))
        shingles[doc_id] = (
            set(map(hash, windows(doc_words, min(width, len(doc_words)))))
            if doc_words
            else set()
        )
    min_similarity = Fraction(str(threshold))
    neighbors = defaultdict(set)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and Fraction(overlap, len(shingles[left]) + len(shingles[right]) - overlap)
            >= min_similarity
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for start in sorted(shingles):
        stack = [start]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = start
                stack += neighbors[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    }


def contamination(texts, benchmark_items, width=10):
    """Match benchmark n-grams and return {doc_id: (word count, matched word positions, item IDs as sorted strings)}."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                items_by_ngram[ngram].add("" if item_id is None else str(item_id))
    lengths = {len(ngram) for ngram in items_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        result[doc_id] = (len(tokens), sorted(matched_positions), sorted(matched_items))
    return result


def compute_base_metrics(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated 5-grams."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(doc_words, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(windows(doc_words, 5))
        if counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def build_token_index(rows):
    """Return (doc_id, start offset, token count, checksum) for each (doc_id, text) row, given in stream order."""
    index, offset = [], 0
    for doc_id, text in rows:
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        index.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return index


def compute_divergences(rows, min_docs=30, smoothing=5, top_terms=50):
    """Return term divergences as sorted (lang, source, part, item, value, rank) rows, given (lang, source, text)."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_probabilities(counts, vocab):
        total = sum(counts[term] + smoothing for term in vocab) or 1
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    result = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= min_docs
        ]
        lang_probs = compute_probabilities(sum(sources.values(), Counter()), vocab)
        source_probs = {
            source: compute_probabilities(counts, vocab)
            for source, counts in sources.items()
        }
        for source, probs in source_probs.items():
            distances = {
                other: sum(abs(probs[t] - source_probs[other][t]) for t in vocab)
                for other in source_probs
                if other != source
            }
            terms = {
                t: probs[t] - lang_probs[t]
                for t in vocab
                if sources[source][t] and probs[t] > lang_probs[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(result)


def leaf(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its left and right sibling digests at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + arity]),
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(nodes[n : n + arity])) for n in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_merkle_proofs(rows, arity=2):
    """Return (doc_id, leaf, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    )
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        build_merkle_tree(list(map(leaf, group)), arity) for group in lang_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def deduplicate_substrings(texts, width=50):
    """Remove n-grams seen in earlier documents; return {doc_id: (word count, removed positions, remaining words)}."""
    first_doc_by_ngram, result = {}, {}
    for doc_id in sorted(texts):
        doc_words, removed = words(texts[doc_id]), set()
        for start, ngram in enumerate(windows(doc_words, width)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed.update(range(start, start + width))
        result[doc_id] = (
            len(doc_words),
            sorted(removed),
            [word for n, word in enumerate(doc_words) if n not in removed],
        )
    return result
