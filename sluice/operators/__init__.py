"""DataFrame-to-DataFrame operators.

``rules`` (validation), ``scd`` (versioned dimensions and merges), ``joins``
(size-checked broadcast and hot-key salting), ``relational`` (filters,
projections, previews, two-table joins), ``keys`` (surrogate keys),
``ingest`` and ``incremental`` (delivered files), ``profile`` (sketches).
"""
