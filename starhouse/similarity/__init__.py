"""Item-item and user-user similarity based on exact co-occurrence counts."""
