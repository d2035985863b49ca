"""Command-line interface: ``main`` defines the arguments, ``commands`` implements the handlers."""
