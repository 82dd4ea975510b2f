"""Models that predict an entity's lifetime-value tier.

Every fitted model is an MLlib ``PipelineModel`` whose ``transform`` adds a ``prediction`` column. Some model
types also add ``probabilities``, an array indexed by tier. The entry point is ``catalogue.fit_model``.
"""
