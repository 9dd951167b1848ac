-- Outcome and deleted image count of each administrator removal.
WITH objects AS (SELECT DISTINCT ON (image_id) image_id, owner_id FROM images),
owned AS (SELECT owner_id, count(DISTINCT image_id) AS n FROM objects WHERE owner_id IS NOT NULL GROUP BY owner_id),
joined AS (
    SELECT r.removal_id, r.account_id, r.requested_at,
           EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.requested_by AND a.role = 'admin') AS by_admin,
           t.role AS target_role
    FROM account_removals r LEFT JOIN accounts t ON t.account_id = r.account_id
),
flagged AS (
    SELECT *, (by_admin AND target_role IS NOT NULL AND target_role <> 'admin') AS honoured FROM joined
),
ranked AS (
    SELECT *, CASE WHEN honoured THEN row_number() OVER (
                  PARTITION BY account_id, honoured ORDER BY requested_at, removal_id) END AS nth
    FROM flagged
),
outcomes AS (
    SELECT removal_id, account_id,
           CASE WHEN NOT by_admin THEN 'not_authorized'
                WHEN target_role IS NULL THEN 'unknown_account'
                WHEN target_role = 'admin' THEN 'protected'
                WHEN nth > 1 THEN 'already_removed'
                ELSE 'removed' END AS outcome
    FROM ranked
)
SELECT o.removal_id, o.account_id, o.outcome,
       (CASE WHEN o.outcome = 'removed' THEN coalesce(w.n, 0) ELSE 0 END)::BIGINT AS n_images
FROM outcomes o LEFT JOIN owned w ON w.owner_id = o.account_id
