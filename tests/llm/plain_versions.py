"""Pure-Python reference implementations of spelling groups and Merkle proofs."""

import hashlib
from collections import Counter, defaultdict
from itertools import batched


def reference_spelling_groups(occurrences, min_length=6, min_count=5, ratio=5):
    """Return (word, form, root, n, n_near, form_n) rows by enumerating every single-character edit of each word."""
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if w and len(w) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = defaultdict(set)
    for word in counts:
        for pos in range(len(word)):
            for candidate in (
                word[:pos] + letter + word[pos + 1 :] for letter in ["", *alphabet]
            ):
                if candidate != word and candidate in counts:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    top_neighbor = {
        word: min(variants, key=lambda w: (-counts[w], w))
        for word, variants in neighbors.items()
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*fields):
    return sha256(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def tree(nodes, arity):
    """Return the Merkle root and each node's proof as a list of (left siblings, right siblings) steps."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // subtree_size
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, subtree_size = [
            sha256(*children) for children in batched(nodes, arity)
        ], subtree_size * arity
    return nodes[0], proofs


def reference_manifest_proofs(leaves, arity):
    """Return (id, leaf, subroot, root, proof) rows for leaves given as (id, group, leaf)."""
    groups = defaultdict(list)
    for row_id, group, digest in sorted(
        leaves, key=lambda row: (row[0] is not None, row[0], row[2])
    ):
        groups[group].append((row_id, digest))
    names = sorted(
        groups, key=lambda group: (group is not None, (group or "").encode())
    )
    subtrees = [tree([digest for _, digest in groups[name]], arity) for name in names]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (*row, subroot, root, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            names, subtrees, subroot_proofs
        )
        for row, proof in zip(groups[name], proofs)
    ]


def folded(digest, proof):
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest
