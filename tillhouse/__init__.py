"""A customer activity lakehouse that turns purchases, server logs and social posts from a message bus into reports."""
