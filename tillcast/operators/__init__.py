"""DataFrame -> DataFrame operators of the demand analytics engine."""
