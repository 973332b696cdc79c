"""Reports on users, usage, spending and items. They read the silver tables without refreshing them."""
