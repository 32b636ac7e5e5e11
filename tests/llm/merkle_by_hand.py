"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib
from collections import defaultdict

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = sha256_hex(left, node_hash, right)
    return node_hash


def _tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    indices, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for index, proof in zip(indices, proofs, strict=True):
            start = index - index % arity
            proof.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def build_manifest(rows: list[dict], arity: int = 2) -> list[dict]:
    """Return each row with its `leaf`, `subroot`, `root` and `proof` added."""
    by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], hash_leaf(row))
    ):
        by_lang[row["lang"]].append({**row, "leaf": hash_leaf(row)})
    groups = [
        by_lang[lang]
        for lang in sorted(
            by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [_tree([row["leaf"] for row in group], arity) for group in groups]
    root, subroot_proofs = _tree([subroot for subroot, _ in subtrees], arity)
    return [
        {**row, "subroot": subroot, "root": root, "proof": proof + subroot_proof}
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]
