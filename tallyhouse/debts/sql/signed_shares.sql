-- Each share twice: as it is, and negated in the reverse direction.
SELECT unnest([debtor, creditor]) AS debtor, unnest([creditor, debtor]) AS creditor, date,
       unnest([share, -share]) AS share
FROM ${explode_members}
