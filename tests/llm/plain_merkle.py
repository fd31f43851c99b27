"""In-memory reference implementation of the Merkle manifest, used to validate the stored one."""

from hashlib import sha256
from itertools import groupby

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
        for name in FIELDS
    )


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root of ``nodes`` and each node's inclusion proof as ``(position, siblings)`` steps."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    position,
                    groups[group_index][:position]
                    + groups[group_index][position + 1 :],
                )
            )
        nodes, leaves_per_node = list(map(digest, groups)), leaves_per_node * fan_out
    return nodes[0], proofs


def fold(node, proof):
    for position, siblings in proof:
        node = digest([*siblings[:position], node, *siblings[position:]])
    return node


def proofs(rows, fan_out=16):
    """Return ``doc_id, source, leaf, subroot, root, proof`` for each row."""

    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(
            sorted(rows, key=sort_key), key=lambda row: row["source"]
        )
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf, group)), fan_out) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (
            row["doc_id"],
            row["source"],
            leaf(row),
            subroot,
            root,
            leaf_proof + subroot_proof,
        )
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]
