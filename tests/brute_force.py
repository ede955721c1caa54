"""Plain-Python versions of the graph algorithms, for checking the Spark jobs on small inputs."""

from __future__ import annotations

from collections import defaultdict, deque


def pagerank(vertices, edges, tol, reset=0.15):
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    rank = {v: reset for v in vertices}
    delta = {v: reset for v in vertices}
    while True:
        msgs = defaultdict(float)
        sent = False
        for s, d in edges:
            if delta.get(s, 0.0) > tol:
                msgs[d] += delta[s] / out[s]
                sent = True
        if not sent:
            break
        delta = {v: (1 - reset) * m for v, m in msgs.items()}
        for v, dv in delta.items():
            rank[v] += dv
    total = sum(rank.values())
    return {v: r * len(rank) / total for v, r in rank.items()}


def shortest_routes(vertices, edges, source):
    """edges: (src, dst, weight) with weight not None.  Returns {id: (dist, route)}."""
    best = {}
    if source in vertices:
        best[source] = (0.0, 0, (source,))
    changed = set(best)
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, float(w)))
    while changed:
        nxt = set()
        for u in changed:
            du, hu, ru = best[u]
            for v, w in adj[u]:
                cand = (du + w, hu + 1, ru + (v,))
                if v not in best or cand < best[v]:
                    best[v] = cand
                    nxt.add(v)
        changed = nxt
    return {v: ((best[v][0], list(best[v][2])) if v in best else (None, [])) for v in vertices}


def hops(vertices, edges, source):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    dist = {}
    if source in vertices:
        dist[source] = 0
        q = deque([source])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
    return {v: dist.get(v) for v in vertices}


def longest_paths(vertices, edges, cost_of):
    """edges: (src, dst, weight).  Returns {id: (distance, origin, hops, hop_origin)}."""
    indeg = defaultdict(int)
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, w))
        indeg[d] += 1
    order, q = [], deque(v for v in vertices if indeg[v] == 0)
    indeg = dict(indeg)
    while q:
        u = q.popleft()
        order.append(u)
        for v, _ in adj[u]:
            indeg[v] -= 1
            if indeg[v] == 0:
                q.append(v)
    if len(order) != len(vertices):
        raise ValueError("cycle")
    # weighted key: (distance, -edges, -origin) maximised; hop key: (hops, -origin) maximised
    wk = {v: (0, 0, -v) for v in vertices}
    hk = {v: (0, -v) for v in vertices}
    for u in order:
        for v, w in adj[u]:
            d, ne, no = wk[u]
            cand = (d + cost_of(w), ne - 1, no)
            if cand > wk[v]:
                wk[v] = cand
            h, ho = hk[u]
            if (h + 1, ho) > hk[v]:
                hk[v] = (h + 1, ho)
    return {v: (wk[v][0], -wk[v][2], hk[v][0], -hk[v][1]) for v in vertices}


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    label = {}
    for members in groups.values():
        m = min(members)
        for v in members:
            label[v] = m
    return label


def descendants(edges):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    out = {}
    for a in list(adj):
        seen, depth = set(), 0
        frontier, k = {a}, 0
        while frontier:
            k += 1
            frontier = {v for u in frontier for v in adj[u]}
            if frontier:
                depth = k
            seen |= frontier
        out[a] = (len(seen), depth)
    return out


def strong_components(vertices, edges):
    """{id: smallest id that it reaches and that reaches it}, by plain reachability."""
    def reach(start, adjacent):
        seen, todo = {start}, [start]
        while todo:
            for v in adjacent[todo.pop()]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        return seen

    forward, backward = defaultdict(set), defaultdict(set)
    for s, d in edges:
        forward[s].add(d)
        backward[d].add(s)
    found = {}
    for v in sorted(vertices):
        if v not in found:
            found.update(dict.fromkeys(reach(v, forward) & reach(v, backward), v))
    return found


def core_numbers(vertices, edges):
    """{id: core} by taking away the vertex with the fewest links again and again."""
    linked = {v: set() for v in vertices}
    for s, d in edges:
        if s != d:
            linked[s].add(d)
            linked[d].add(s)
    core, k = {}, 0
    while linked:
        v = min(linked, key=lambda u: len(linked[u]))
        k = max(k, len(linked[v]))
        core[v] = k
        for u in linked.pop(v):
            linked[u].discard(v)
    return core
