"""Graph analyses of the performer collaboration network.

Two performers are *partners* if they share a recording. The number of pairs grows quadratically
with cast size, so the analyses use message passing on the bipartite performer-recording graph.
"""
