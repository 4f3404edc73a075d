"""DataFrame -> DataFrame operators over the catalogue and the vote feed."""
