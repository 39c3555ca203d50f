"""Brute-force reference for the conversation trie: lists every prefix and the conversations that share it."""

import hashlib
from collections import defaultdict

Turn = tuple[str, str]


def members_by_prefix(
    conversations: dict[int, list[Turn]],
) -> dict[tuple[Turn, ...], list[int]]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    return members


def reference_nodes(conversations: dict[int, list[Turn]]) -> list[dict]:
    members = members_by_prefix(conversations)
    children = defaultdict(list)
    for prefix in filter(None, members):
        children[prefix[:-1]].append(prefix)
    nodes = []
    for prefix, conv_ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        terminal_ids = [
            conv_id
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        nodes.append(
            {
                "conv_id": conv_ids[0],
                "depth": len(prefix),
                "parent_conv_id": members[prefix[:-1]][0] if prefix else None,
                "n_convs": len(conv_ids),
                "n_ends": len(terminal_ids),
                "n_children": len(children[prefix]),
                "n_leaves": sum(not children[node] for node in subtree),
                "saved": sum(
                    (len(members[node]) - 1) * len(node[-1][1].encode())
                    for node in subtree
                    if node
                ),
                "ends_sha256": hashlib.sha256(
                    ",".join(map(str, terminal_ids)).encode()
                ).hexdigest(),
            }
        )
    return nodes
