"""DataFrame transformations and the models built on them.

- General: ``staging``, ``joins``, ``ordering``, ``components``, ``estimates``, ``reports``.
- Exports and posts: ``export_checks``, ``ratings``, ``vocabulary``.
- Classification: ``features``, ``classifiers``, ``tuning``, ``comparisons``, ``model_tables``,
  ``metrics``, ``roc``.
- Topics: ``topics`` and ``topic_analysis``, on top of ``topic_passes`` and ``topic_math``.
- Baskets: ``baskets``, ``itemsets``, ``rules`` and ``cooccurrence``, on top of ``shard_mining``.
"""
