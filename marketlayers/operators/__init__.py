"""DataFrame -> DataFrame steps. None of them writes; jobs in :mod:`marketlayers.plans` do."""
