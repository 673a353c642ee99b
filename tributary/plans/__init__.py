"""The jobs over a tables folder.  Batch forms live in ``events``, ``users``,
``routes``, ``orders``, ``profiles``, ``replicas`` and ``monitoring``, each
beside a DuckDB statement of what it returns; ``streams`` runs the streaming
jobs until the available input is processed."""
