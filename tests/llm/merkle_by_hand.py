"""A Merkle manifest worked out node by node, to compare with."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root over ``nodes`` and for each of them what stands before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, grouped = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k in range(len(run)):
                for m in members[i + k]:
                    paths[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            grouped.append([m for group in members[i : i + 2] for m in group])
        nodes, members = above, grouped
    return nodes[0], paths


def manifest(rows):
    """``(id, leaf, subroot, root, proof)`` of ``(id, group, values)`` rows."""
    groups = defaultdict(list)
    for doc_id, group, values in rows:
        groups[group].append((doc_id is not None, doc_id or 0, record(values), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    grown = [tree([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda x: x[:3])]) for name in names]
    root, above = tree([subroot for subroot, _ in grown])
    out = []
    for name, (subroot, paths), rest in zip(names, grown, above):
        for (_, _, leaf, doc_id), path in zip(sorted(groups[name], key=lambda x: x[:3]), paths):
            out.append((doc_id, leaf, subroot, root, [*path, *rest]))
    return out
