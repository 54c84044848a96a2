"""Job plans: the roster pipeline and the analyses built on it."""
