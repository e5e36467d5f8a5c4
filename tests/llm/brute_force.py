"""Plain Python reference implementations of the operators, used to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from hashlib import md5
from html import unescape
from itertools import batched, combinations, count, groupby
from math import hypot, log
from operator import eq, mul

from onemark.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def base_quality_metrics(text):
    words = WORD.findall(text)
    ngrams = list(zip(*[words[i:] for i in range(5)]))
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def is_junk_line(line):
    def matches(pattern):
        return re.search(pattern, line, re.IGNORECASE | re.ASCII)

    words = WORD.findall(line)
    n_separators = len(re.findall(quality.MENU_SEPARATOR, line, re.ASCII))
    n_symbols = sum(map(line.encode().count, quality.SYMBOLS + quality.RARE_MARKS))
    failures = [
        n_separators >= 2 and len(words) - n_separators <= 3 * (n_separators + 1),
        matches(quality.MENU_LINE),
        len(words) <= 30 and any(map(matches, quality.NOTICE_PHRASES)),
        n_symbols > 3 and n_symbols > 0.2 * sum(map(len, words)),
        not matches(quality.SENTENCE_END),
    ]
    return bool(words) and any(failures)


def evaluate_quality(text):
    metrics = base_quality_metrics(text)
    lines = text.split("\n")
    clean_text = "\n".join(line for line in lines if not is_junk_line(line))
    lost_chars = metrics["word_chars"] - base_quality_metrics(clean_text)["word_chars"]
    passed = not metrics["base_failed"] and 2 * lost_chars <= metrics["word_chars"]
    return metrics | {
        "clean_text": clean_text,
        "lost_chars": lost_chars,
        "kept": passed,
    }


def repeated_spans(texts, window_size, keep_first=False):
    """Return the maximal byte ranges covered by repeated windows in each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window_size] for t in texts for i in range(len(t) - window_size + 1)
    )
    result, seen = [], set()
    for text in texts:
        spans = []
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            if window in seen if keep_first else counts[window] > 1:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + window_size))
            seen.add(window)
        result.append(spans)
    return result


def without_spans(text, spans):
    removed_offsets = {i for start, end in spans for i in range(start, end)}
    return bytes(
        byte for i, byte in enumerate((text or "").encode()) if i not in removed_offsets
    )


def shingle_counts(text):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def near_duplicate_classes(texts, threshold=0.8):
    """Map each id to the smallest id in its cluster, comparing all texts that share a shingle."""
    counts = {doc: shingle_counts(text) for doc, text in texts.items()}
    docs_by_shingle = defaultdict(list)
    for doc in texts:
        for shingle in counts[doc]:
            docs_by_shingle[shingle].append(doc)
    labels = {doc: doc for doc in texts}
    candidate_groups = set(map(tuple, docs_by_shingle.values()))
    for a, b in {pair for docs in candidate_groups for pair in combinations(docs, 2)}:
        if (
            labels[a] != labels[b]
            and weighted_jaccard(counts[a], counts[b]) >= threshold
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc: low if label == high else label for doc, label in labels.items()
            }
    return labels


def remove_template_lines(texts, prefix_length=2, min_documents=5, min_match_ratio=0.7):
    def mask_and_tokenize(line):
        masked = re.sub(
            "[A-Za-z0-9]+", lambda m: m[0] if m[0].isalpha() else "<*>", line
        )
        return tuple(WORD.findall(masked))

    docs_by_line = defaultdict(set)
    for doc, text in texts.items():
        for tokens in filter(None, map(mask_and_tokenize, text.split("\n"))):
            docs_by_line[tokens].add(doc)
    support = Counter()
    for tokens, docs in docs_by_line.items():
        for slot in enumerate(tokens):
            support[len(tokens), tokens[:prefix_length], slot] += len(docs)
    frequent_keys = [key for key, n in support.items() if n >= min_documents]
    cardinality = Counter(
        (length, prefix, position) for length, prefix, (position, _) in frequent_keys
    )
    templates = defaultdict(set)
    lookup_keys = {}
    min_matches = {}
    for tokens in docs_by_line:
        leaf = len(tokens), tokens[:prefix_length]
        min_matches[tokens] = next(
            n for n in count(1) if n / len(tokens) >= min_match_ratio
        )
        slots = [
            slot for slot in enumerate(tokens) if support[*leaf, slot] >= min_documents
        ]
        if len(slots) < min_matches[tokens]:
            continue
        rarity_scores = {slot: -support[*leaf, slot] for slot in slots}
        cardinality_scores = {slot: cardinality[*leaf, slot[0]] for slot in slots}
        lookup_keys[tokens] = (
            *leaf,
            sorted(slots, key=rarity_scores.get)[min_matches[tokens] - 1],
        )
        for scores in rarity_scores, cardinality_scores:
            cutoff = sorted(scores.values())[min_matches[tokens] - 1]
            fixed_slots = {slot for slot in slots if scores[slot] <= cutoff}
            templates[tokens].add(
                tuple(s[1] if s in fixed_slots else "<*>" for s in enumerate(tokens))
            )

    ranked = sorted(
        lookup_keys,
        key=lambda t: (len(docs_by_line[t]), md5(" ".join(t).encode()).digest()),
    )
    representatives = {
        (len(t), t[:prefix_length], slot): t for t in ranked for slot in enumerate(t)
    }
    for tokens, slot in lookup_keys.items():
        if (
            min_matches[tokens]
            <= sum(map(eq, tokens, representatives[slot]))
            < len(tokens)
        ):
            for member in (tokens, representatives[slot]):
                templates[member].add(representatives[slot])
    docs_by_template = defaultdict(set)
    for tokens, docs in docs_by_line.items():
        for template in templates[tokens]:
            docs_by_template[template] |= docs

    def should_keep(line):
        return all(
            len(docs_by_template[template]) < min_documents
            for template in templates[mask_and_tokenize(line)]
        )

    return {
        doc: "\n".join(filter(should_keep, text.split("\n")))
        for doc, text in texts.items()
    }


def top_k(queries, candidates, k):
    neighbors = []
    for query_id, query_vector in queries:
        scores = [
            (-sum(map(int.__mul__, query_vector, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        neighbors += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


def text_blocks(html):
    """Split well-formed HTML into text blocks with own and adjacent word counts and link densities."""
    html = re.sub(
        r"<(title|script|style|button|textarea)\b.*?</\1>", "", html, flags=re.DOTALL
    )
    texts, features = [], [(0, 0)]
    for fragment in re.split(r"<(?!/?(?:a|b|br|code|input|label)\b)[^>]*>", html):
        link_text = "".join(re.findall("<a [^>]*>(.*?)</a>", fragment))
        if words := unescape(
            re.sub("<[^>]*>", "", fragment.replace("<br>", " "))
        ).split():
            texts.append(" ".join(words))
            features.append(
                (len(words), len("".join(link_text.split())) / len("".join(words)))
            )
    features.append((0, 0))
    return [
        (text, *features[i + 1], *features[i], *features[i + 2])
        for i, text in enumerate(texts)
    ]


def classify_block(tree, block):
    while not isinstance(tree, bool):
        tree = tree.at_most if block[tree.feature] <= tree.threshold else tree.above
    return tree


def match_url_rule(host, path, rules):
    matches = [
        (len(h + p), len(h), action, h + p)
        for h, p, action in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, _, action, rule = max(matches, default=(0, 0, "allow", None))
    return rule, action


def best_two_fit(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= swap_capacity
        ]
        if pairs:
            remaining = sorted([*remaining, packed.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                packed.append(length)
                remaining.remove(length)
        yield packed


def sequence_lengths(chunks):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = []
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    for _, sequence_chunks in groupby(sorted_chunks, lambda chunk: chunk.sequence_id):
        offset = 0
        for chunk in sequence_chunks:
            assert chunk.offset == offset
            offset += chunk.length
        lengths.append(offset)
    return lengths


def hard_negatives(
    anchors, candidates, n_positives=5, n_negatives=5, percents=(80, 100)
):
    triplets = []
    for anchor_id, anchor_vector, anchor_label in anchors:
        scores = [
            (sum(map(mul, anchor_vector, v)), n, label)
            for n, v, label in candidates
            if n != anchor_id
        ]
        scores.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scores if row[2] == anchor_label
        ][:n_positives]:
            negatives = [
                (n, positive_score, score)
                for score, n, label in scores
                if label != anchor_label
                and percents[0] * positive_score
                <= 100 * score
                <= percents[1] * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, *hit)
                for rank, hit in enumerate(negatives[:n_negatives], 1)
            ]
    return sorted(triplets)


def nearest_entry(part, codebook):
    """Return the squared distance and index of the nearest centroid in the codebook."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(part, c)), i) for i, c in enumerate(codebook)
    )


def product_codes(vectors, n_subspaces=16, n_centroids=64, n_iterations=2):
    """Return the PQ codebooks and each vector's code and error, seeding from the first vectors."""
    subspaces = list(
        zip(*[batched(vector, len(vector) // n_subspaces) for vector in vectors])
    )
    codebooks = [list(subspace[:n_centroids]) for subspace in subspaces]
    for subspace, codebook in list(zip(subspaces, codebooks)) * n_iterations:
        clusters = defaultdict(list)
        for subvector in subspace:
            clusters[nearest_entry(subvector, codebook)[1]].append(subvector)
        for index, members in clusters.items():
            codebook[index] = tuple(
                sum(values) // len(members) for values in zip(*members)
            )
    assignments = [
        list(zip(*map(nearest_entry, row, codebooks))) for row in zip(*subspaces)
    ]
    return codebooks, [
        (bytes(indexes), sum(distances)) for distances, indexes in assignments
    ]


def tf_idf_vectors(texts):
    term_freqs = [Counter(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    idf = {word: 1 + log((1 + len(texts)) / (1 + n)) for word, n in doc_freqs.items()}
    vectors = [
        {word: (1 + log(n)) * idf[word] for word, n in tf.items()} for tf in term_freqs
    ]
    return [
        {word: weight / hypot(*v.values()) for word, weight in v.items()}
        for v in vectors
    ]
