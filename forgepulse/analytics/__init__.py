"""Reports on the poller, repositories, accounts and the account-repository graph."""
