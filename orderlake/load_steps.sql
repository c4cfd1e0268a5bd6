-- The steps of a load, for the cross-check statements to build on. For each export:
--   typed_*    converted values, with the untouched row in `raw`
--   checked_*  the same with `broken`, the list of broken row rules as 'column:rule'
--   fated_*    the same with `fate` and, for refused rows, `violations`
--   core_*     the loaded rows
WITH
typed_both_customers AS NOT MATERIALIZED (
    SELECT is_next, row_no, r AS raw,
        read_id(r.customer_id) AS customer_id,
        trim(r.full_name, ' ') AS full_name,
        lower(trim(r.email, ' ')) AS email,
        trim(r.phone, ' ') AS phone,
        trim(r.city, ' ') AS city,
        lower(trim(r.segment, ' ')) AS segment,
        read_time(r.created_at) AS created_at,
        read_int(r.is_active) <> 0 AS is_active,
        read_time(r.deleted_at) AS deleted_at
    FROM (
        SELECT false AS is_next, * FROM raw_customers
        UNION ALL SELECT true, * FROM raw_customers_next
    ) r
),
checked_both_customers AS (
    SELECT *, list_filter([
        if(customer_id IS NULL AND raw.customer_id IS NOT NULL, 'customer_id:cast', NULL),
        if(created_at IS NULL AND raw.created_at IS NOT NULL, 'created_at:cast', NULL),
        if(is_active IS NULL AND raw.is_active IS NOT NULL, 'is_active:cast', NULL),
        if(deleted_at IS NULL AND trim(raw.deleted_at, ' ') <> '', 'deleted_at:cast', NULL),
        if(customer_id IS NULL, 'customer_id:not_null', NULL),
        if(full_name IS NULL, 'full_name:not_null', NULL),
        if(email IS NULL, 'email:not_null', NULL),
        if(phone IS NULL, 'phone:not_null', NULL),
        if(city IS NULL, 'city:not_null', NULL),
        if(segment IS NULL, 'segment:not_null', NULL),
        if(created_at IS NULL, 'created_at:not_null', NULL),
        if(is_active IS NULL, 'is_active:not_null', NULL),
        if(length(full_name) > 100, 'full_name:max_length', NULL),
        if(length(phone) > 13, 'phone:max_length', NULL),
        if(length(city) > 50, 'city:max_length', NULL),
        if(length(segment) > 50, 'segment:max_length', NULL),
        if(email NOT SIMILAR TO '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]+', 'email:pattern', NULL),
        if(phone NOT SIMILAR TO '\+5959[0-9]{8}', 'phone:pattern', NULL),
        if(segment NOT IN ('retail', 'wholesale', 'online_only', 'vip'), 'segment:domain', NULL),
        if(is_active = (deleted_at IS NOT NULL), 'deleted_at:soft_delete', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_both_customers
),
checked_customers AS (FROM checked_both_customers WHERE NOT is_next),
checked_customers_next AS (FROM checked_both_customers WHERE is_next),
valid_customers AS (FROM checked_customers WHERE broken = []),
phone_winner_clashes AS (
    SELECT row_no,
        if(row_no > min(row_no) OVER (PARTITION BY customer_id), ['customer_id:primary_key'], [])
        || if(row_no > min(row_no) OVER (PARTITION BY email), ['email:unique'], []) AS clashes
    FROM valid_customers
    WHERE row_no IN (SELECT min(row_no) FROM valid_customers GROUP BY phone)
),
fated_customers AS (
    SELECT checked_customers.*, broken || coalesce(clashes, []) AS violations,
        CASE WHEN broken <> [] THEN 'invalid'
             WHEN clashes IS NULL THEN 'repeated_phone'
             WHEN clashes <> [] THEN 'repeated_key'
             ELSE 'loaded' END AS fate
    FROM checked_customers LEFT JOIN phone_winner_clashes USING (row_no)
),
core_customers AS (
    SELECT customer_id, full_name, email, phone, city, segment, created_at, is_active, deleted_at
    FROM fated_customers WHERE fate = 'loaded'
),

typed_products AS (
    SELECT row_no, r AS raw,
        read_id(r.product_id) AS product_id,
        trim(r.sku, ' ') AS sku,
        trim(r.product_name, ' ') AS product_name,
        lower(trim(r.category, ' ')) AS category,
        trim(r.brand, ' ') AS brand,
        read_money(r.unit_price) AS unit_price,
        read_money(r.unit_cost) AS unit_cost,
        read_time(r.created_at) AS created_at,
        read_flag(r.is_active) AS is_active,
        read_time(r.deleted_at) AS deleted_at
    FROM raw_products r
),
checked_products AS (
    SELECT *, list_filter([
        if(product_id IS NULL AND raw.product_id IS NOT NULL, 'product_id:cast', NULL),
        if(unit_price IS NULL AND raw.unit_price IS NOT NULL, 'unit_price:cast', NULL),
        if(unit_cost IS NULL AND raw.unit_cost IS NOT NULL, 'unit_cost:cast', NULL),
        if(created_at IS NULL AND raw.created_at IS NOT NULL, 'created_at:cast', NULL),
        if(is_active IS NULL AND raw.is_active IS NOT NULL, 'is_active:cast', NULL),
        if(deleted_at IS NULL AND trim(raw.deleted_at, ' ') <> '', 'deleted_at:cast', NULL),
        if(product_id IS NULL, 'product_id:not_null', NULL),
        if(sku IS NULL, 'sku:not_null', NULL),
        if(product_name IS NULL, 'product_name:not_null', NULL),
        if(category IS NULL, 'category:not_null', NULL),
        if(brand IS NULL, 'brand:not_null', NULL),
        if(unit_price IS NULL, 'unit_price:not_null', NULL),
        if(unit_cost IS NULL, 'unit_cost:not_null', NULL),
        if(created_at IS NULL, 'created_at:not_null', NULL),
        if(is_active IS NULL, 'is_active:not_null', NULL),
        if(length(sku) > 14, 'sku:max_length', NULL),
        if(length(product_name) > 100, 'product_name:max_length', NULL),
        if(length(category) > 50, 'category:max_length', NULL),
        if(length(brand) > 50, 'brand:max_length', NULL),
        if(sku NOT SIMILAR TO 'SKU-[A-Z0-9]{10}', 'sku:pattern', NULL),
        if(product_name NOT SIMILAR TO '[A-Z][a-zA-Z]* [a-z]+ [A-Z0-9]+', 'product_name:pattern', NULL),
        if(category NOT SIMILAR TO '[a-z]+', 'category:pattern', NULL),
        if(brand NOT SIMILAR TO '[A-Z][a-zA-Z]*', 'brand:pattern', NULL),
        if(unit_price <= 0, 'unit_price:range', NULL),
        if(unit_cost <= 0, 'unit_cost:range', NULL),
        if(is_active = (deleted_at IS NOT NULL), 'deleted_at:soft_delete', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_products
),
product_clashes AS (
    SELECT row_no,
        if(row_no > min(row_no) OVER (PARTITION BY product_id), ['product_id:primary_key'], [])
        || if(row_no > min(row_no) OVER (PARTITION BY sku), ['sku:unique'], []) AS clashes
    FROM checked_products WHERE broken = []
),
fated_products AS (
    SELECT checked_products.*, broken || coalesce(clashes, []) AS violations,
        CASE WHEN broken <> [] THEN 'invalid'
             WHEN clashes <> [] THEN 'repeated_key'
             ELSE 'loaded' END AS fate
    FROM checked_products LEFT JOIN product_clashes USING (row_no)
),
core_products AS (
    SELECT * EXCLUDE (row_no, raw, broken, violations, fate) FROM fated_products WHERE fate = 'loaded'
),

typed_both_orders AS NOT MATERIALIZED (
    SELECT is_next, row_no, r AS raw,
        read_id(r.order_id) AS order_id,
        read_id(r.customer_id) AS customer_id,
        read_time(r.order_datetime) AS order_datetime,
        lower(trim(r.channel, ' ')) AS channel,
        upper(trim(r.currency, ' ')) AS currency,
        lower(trim(r.current_status, ' ')) AS current_status,
        read_flag(r.is_active) AS is_active,
        read_time(r.deleted_at) AS deleted_at,
        read_money(r.order_total) AS order_total
    FROM (
        SELECT false AS is_next, * FROM raw_orders UNION ALL SELECT true, * FROM raw_orders_next
    ) r
),
checked_both_orders AS (
    SELECT *, list_filter([
        if(order_id IS NULL AND raw.order_id IS NOT NULL, 'order_id:cast', NULL),
        if(customer_id IS NULL AND raw.customer_id IS NOT NULL, 'customer_id:cast', NULL),
        if(order_datetime IS NULL AND raw.order_datetime IS NOT NULL, 'order_datetime:cast', NULL),
        if(is_active IS NULL AND raw.is_active IS NOT NULL, 'is_active:cast', NULL),
        if(deleted_at IS NULL AND trim(raw.deleted_at, ' ') <> '', 'deleted_at:cast', NULL),
        if(order_total IS NULL AND raw.order_total IS NOT NULL, 'order_total:cast', NULL),
        if(order_id IS NULL, 'order_id:not_null', NULL),
        if(customer_id IS NULL, 'customer_id:not_null', NULL),
        if(order_datetime IS NULL, 'order_datetime:not_null', NULL),
        if(channel IS NULL, 'channel:not_null', NULL),
        if(currency IS NULL, 'currency:not_null', NULL),
        if(current_status IS NULL, 'current_status:not_null', NULL),
        if(is_active IS NULL, 'is_active:not_null', NULL),
        if(order_total IS NULL, 'order_total:not_null', NULL),
        if(length(channel) > 50, 'channel:max_length', NULL),
        if(length(currency) > 3, 'currency:max_length', NULL),
        if(length(current_status) > 50, 'current_status:max_length', NULL),
        if(currency NOT SIMILAR TO '[A-Z]{3}', 'currency:pattern', NULL),
        if(channel NOT IN ('mobile', 'web', 'store', 'phone'), 'channel:domain', NULL),
        if(order_total < 0, 'order_total:range', NULL),
        if(is_active = (deleted_at IS NOT NULL), 'deleted_at:soft_delete', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_both_orders
),
checked_orders AS (FROM checked_both_orders WHERE NOT is_next),
fated_orders AS (
    SELECT *,
        coalesce(early, if(row_no > min(row_no) OVER same_id, 'repeated_key', 'loaded')) AS fate,
        CASE WHEN 'customer_id:cast' IN broken THEN ['customer_id:cast']
             WHEN fate = 'invalid' THEN broken
             WHEN fate = 'repeated_key' THEN ['order_id:primary_key']
             ELSE [] END AS violations
    FROM (
        SELECT *,
            CASE WHEN 'customer_id:cast' IN broken THEN 'invalid'
                 WHEN customer_id IN (SELECT customer_id FROM core_customers) IS NOT TRUE THEN 'orphan'
                 WHEN broken <> [] THEN 'invalid' END AS early
        FROM checked_orders
    )
    WINDOW same_id AS (PARTITION BY early, order_id)
),
core_orders AS (
    SELECT * EXCLUDE (is_next, row_no, raw, broken, early, fate, violations)
    FROM fated_orders WHERE fate = 'loaded'
),
next_order_versions AS (
    SELECT * EXCLUDE (is_next, row_no, raw, broken)
    FROM checked_both_orders
    WHERE is_next AND broken = [] AND customer_id IN (SELECT customer_id FROM core_customers)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
),

typed_items AS (
    SELECT row_no, r AS raw,
        read_id(r.order_item_id) AS order_item_id,
        read_id(r.order_id) AS order_id,
        read_id(r.product_id) AS product_id,
        read_int(r.quantity) AS quantity,
        read_money(r.unit_price) AS unit_price,
        read_rate(r.discount_rate) AS discount_rate,
        read_money(r.line_total) AS line_total
    FROM raw_order_items r
),
checked_items AS (
    SELECT *, list_filter([
        if(order_item_id IS NULL AND raw.order_item_id IS NOT NULL, 'order_item_id:cast', NULL),
        if(order_id IS NULL AND raw.order_id IS NOT NULL, 'order_id:cast', NULL),
        if(product_id IS NULL AND raw.product_id IS NOT NULL, 'product_id:cast', NULL),
        if(quantity IS NULL AND raw.quantity IS NOT NULL, 'quantity:cast', NULL),
        if(unit_price IS NULL AND raw.unit_price IS NOT NULL, 'unit_price:cast', NULL),
        if(discount_rate IS NULL AND raw.discount_rate IS NOT NULL, 'discount_rate:cast', NULL),
        if(line_total IS NULL AND raw.line_total IS NOT NULL, 'line_total:cast', NULL),
        if(order_item_id IS NULL, 'order_item_id:not_null', NULL),
        if(order_id IS NULL, 'order_id:not_null', NULL),
        if(product_id IS NULL, 'product_id:not_null', NULL),
        if(quantity IS NULL, 'quantity:not_null', NULL),
        if(unit_price IS NULL, 'unit_price:not_null', NULL),
        if(discount_rate IS NULL, 'discount_rate:not_null', NULL),
        if(line_total IS NULL, 'line_total:not_null', NULL),
        if(quantity <= 0, 'quantity:range', NULL),
        if(unit_price <= 0, 'unit_price:range', NULL),
        if(discount_rate < 0 OR discount_rate >= 1, 'discount_rate:range', NULL),
        if(line_total <= 0 OR line_total <> CAST(unit_price AS DECIMAL(21, 2)) * quantity,
           'line_total:line_total', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_items
),
fated_items AS (
    SELECT *,
        CASE WHEN early IS NOT NULL THEN early
             WHEN row_no > min(row_no) OVER (PARTITION BY early, order_item_id) THEN 'repeated_key'
             WHEN NOT product_known THEN 'unknown_product'
             ELSE 'loaded' END AS fate,
        CASE WHEN 'order_id:cast' IN broken THEN ['order_id:cast']
             WHEN fate = 'invalid' THEN broken
             WHEN fate = 'repeated_key' THEN ['order_item_id:primary_key']
             WHEN fate = 'unknown_product' THEN ['product_id:foreign_key']
             ELSE [] END AS violations
    FROM (
        SELECT *, product_id IN (SELECT product_id FROM core_products) AS product_known,
            CASE WHEN 'order_id:cast' IN broken THEN 'invalid'
                 WHEN order_id IN (SELECT order_id FROM core_orders) IS NOT TRUE THEN 'orphan'
                 WHEN broken <> [] THEN 'invalid' END AS early
        FROM checked_items
    )
),
core_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_rate, line_total
    FROM fated_items WHERE fate = 'loaded'
),

typed_payments AS (
    SELECT row_no, r AS raw,
        read_id(r.payment_id) AS payment_id,
        read_id(r.order_id) AS order_id,
        read_time(r.payment_datetime) AS payment_datetime,
        lower(trim(r.method, ' ')) AS method,
        lower(trim(r.payment_status, ' ')) AS payment_status,
        read_money(r.amount) AS amount,
        upper(trim(r.currency, ' ')) AS currency
    FROM raw_payments r
),
checked_payments AS (
    SELECT *, list_filter([
        if(payment_id IS NULL AND raw.payment_id IS NOT NULL, 'payment_id:cast', NULL),
        if(order_id IS NULL AND raw.order_id IS NOT NULL, 'order_id:cast', NULL),
        if(payment_datetime IS NULL AND raw.payment_datetime IS NOT NULL, 'payment_datetime:cast', NULL),
        if(amount IS NULL AND raw.amount IS NOT NULL, 'amount:cast', NULL),
        if(payment_id IS NULL, 'payment_id:not_null', NULL),
        if(order_id IS NULL, 'order_id:not_null', NULL),
        if(payment_datetime IS NULL, 'payment_datetime:not_null', NULL),
        if(method IS NULL, 'method:not_null', NULL),
        if(payment_status IS NULL, 'payment_status:not_null', NULL),
        if(amount IS NULL, 'amount:not_null', NULL),
        if(currency IS NULL, 'currency:not_null', NULL),
        if(length(method) > 50, 'method:max_length', NULL),
        if(length(payment_status) > 50, 'payment_status:max_length', NULL),
        if(length(currency) > 3, 'currency:max_length', NULL),
        if(currency NOT SIMILAR TO '[A-Z]{3}', 'currency:pattern', NULL),
        if(method NOT IN ('card', 'transfer', 'cash', 'wallet'), 'method:domain', NULL),
        if(payment_status NOT IN ('rejected', 'pending', 'approved', 'refunded'),
           'payment_status:domain', NULL),
        if(amount <= 0, 'amount:range', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_payments
),
fated_payments AS (
    SELECT *,
        coalesce(early, if(row_no > min(row_no) OVER same_id, 'repeated_key', 'loaded')) AS fate,
        CASE WHEN unreadable <> [] THEN unreadable
             WHEN fate = 'invalid' THEN broken
             WHEN fate = 'repeated_key' THEN ['payment_id:primary_key']
             ELSE [] END AS violations
    FROM (
        SELECT *, list_intersect(broken, ['order_id:cast', 'amount:cast']) AS unreadable,
            CASE WHEN unreadable <> [] THEN 'invalid'
                 WHEN order_id IN (SELECT order_id FROM core_orders) IS NOT TRUE THEN 'orphan'
                 WHEN amount IS NULL OR amount <= 0 THEN 'no_amount'
                 WHEN broken <> [] THEN 'invalid' END AS early
        FROM checked_payments
    )
    WINDOW same_id AS (PARTITION BY early, payment_id)
),
core_payments AS (
    SELECT payment_id, order_id, payment_datetime, method, payment_status, amount, currency
    FROM fated_payments WHERE fate = 'loaded'
),

-- The history's changed_at is kept as the wall-clock time of UTC.
typed_history AS (
    SELECT row_no, r AS raw,
        read_id(r.status_history_id) AS status_history_id,
        read_id(r.order_id) AS order_id,
        lower(trim(r.status, ' ')) AS status,
        read_time(r.changed_at) AS changed_at,
        lower(trim(r.changed_by, ' ')) AS changed_by,
        nullif(trim(r.reason, ' '), '') AS reason
    FROM raw_order_status_history r
),
checked_history AS (
    SELECT *, list_filter([
        if(status_history_id IS NULL AND raw.status_history_id IS NOT NULL,
           'status_history_id:cast', NULL),
        if(order_id IS NULL AND raw.order_id IS NOT NULL, 'order_id:cast', NULL),
        if(changed_at IS NULL AND raw.changed_at IS NOT NULL, 'changed_at:cast', NULL),
        if(status_history_id IS NULL, 'status_history_id:not_null', NULL),
        if(order_id IS NULL, 'order_id:not_null', NULL),
        if(status IS NULL, 'status:not_null', NULL),
        if(changed_at IS NULL, 'changed_at:not_null', NULL),
        if(changed_by IS NULL, 'changed_by:not_null', NULL),
        if(length(status) > 50, 'status:max_length', NULL),
        if(length(changed_by) > 50, 'changed_by:max_length', NULL),
        if(length(reason) > 50, 'reason:max_length', NULL),
        if(status NOT IN ('created', 'paid', 'packed', 'shipped', 'delivered', 'cancelled', 'refunded'),
           'status:domain', NULL),
        if(changed_by NOT IN ('user', 'payment_gateway', 'ops', 'system', 'warehouse'),
           'changed_by:domain', NULL),
        if((reason IS NOT NULL AND status NOT IN ('cancelled', 'refunded'))
           OR reason NOT IN ('chargeback', 'customer_request', 'fraud_check', 'out_of_stock',
                             'payment_failed', 'return', 'service_issue'),
           'reason:status_reason', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_history
),
fated_history AS (
    SELECT *,
        coalesce(early, if(row_no > min(row_no) OVER same_id, 'repeated_key', 'loaded')) AS fate,
        CASE WHEN 'order_id:cast' IN broken THEN ['order_id:cast']
             WHEN fate = 'invalid' THEN broken
             WHEN fate = 'repeated_key' THEN ['status_history_id:primary_key']
             ELSE [] END AS violations
    FROM (
        SELECT *,
            CASE WHEN 'order_id:cast' IN broken THEN 'invalid'
                 WHEN order_id IN (SELECT order_id FROM core_orders) IS NOT TRUE THEN 'orphan'
                 WHEN broken <> [] THEN 'invalid' END AS early
        FROM checked_history
    )
    WINDOW same_id AS (PARTITION BY early, status_history_id)
),
core_history AS (
    SELECT status_history_id, order_id, status, changed_at, changed_by, reason
    FROM fated_history WHERE fate = 'loaded'
),

typed_audit AS (
    SELECT row_no, r AS raw,
        read_id(r.audit_id) AS audit_id,
        read_id(r.order_id) AS order_id,
        lower(trim(r.field_name, ' ')) AS field_name,
        upper(trim(r.old_value, ' ')) AS old_value,
        upper(trim(r.new_value, ' ')) AS new_value,
        read_time(r.changed_at) AS changed_at,
        lower(trim(r.changed_by, ' ')) AS changed_by
    FROM raw_order_audit r
),
checked_audit AS (
    SELECT *, list_filter([
        if(audit_id IS NULL AND raw.audit_id IS NOT NULL, 'audit_id:cast', NULL),
        if(order_id IS NULL AND raw.order_id IS NOT NULL, 'order_id:cast', NULL),
        if(changed_at IS NULL AND raw.changed_at IS NOT NULL, 'changed_at:cast', NULL),
        if(audit_id IS NULL, 'audit_id:not_null', NULL),
        if(order_id IS NULL, 'order_id:not_null', NULL),
        if(field_name IS NULL, 'field_name:not_null', NULL),
        if(old_value IS NULL, 'old_value:not_null', NULL),
        if(new_value IS NULL, 'new_value:not_null', NULL),
        if(changed_at IS NULL, 'changed_at:not_null', NULL),
        if(changed_by IS NULL, 'changed_by:not_null', NULL),
        if(length(field_name) > 50, 'field_name:max_length', NULL),
        if(length(old_value) > 6, 'old_value:max_length', NULL),
        if(length(new_value) > 6, 'new_value:max_length', NULL),
        if(length(changed_by) > 50, 'changed_by:max_length', NULL),
        if(old_value NOT SIMILAR TO '[A-Z0-9]{6}', 'old_value:pattern', NULL),
        if(new_value NOT SIMILAR TO '[A-Z0-9]{6}', 'new_value:pattern', NULL),
        if(field_name NOT IN ('current_status', 'customer_phone', 'notes', 'order_total',
                              'shipping_address'), 'field_name:domain', NULL),
        if(changed_by NOT IN ('system', 'support', 'ops'), 'changed_by:domain', NULL)
    ], lambda rule: rule IS NOT NULL) AS broken
    FROM typed_audit
),
fated_audit AS (
    SELECT *,
        coalesce(early, if(row_no > min(row_no) OVER same_id, 'repeated_key', 'loaded')) AS fate,
        CASE WHEN 'order_id:cast' IN broken THEN ['order_id:cast']
             WHEN fate = 'invalid' THEN broken
             WHEN fate = 'repeated_key' THEN ['audit_id:primary_key']
             ELSE [] END AS violations
    FROM (
        SELECT *,
            CASE WHEN 'order_id:cast' IN broken THEN 'invalid'
                 WHEN order_id IN (SELECT order_id FROM core_orders) IS NOT TRUE THEN 'orphan'
                 WHEN broken <> [] THEN 'invalid' END AS early
        FROM checked_audit
    )
    WINDOW same_id AS (PARTITION BY early, audit_id)
),
core_audit AS (
    SELECT audit_id, order_id, field_name, old_value, new_value, changed_at, changed_by
    FROM fated_audit WHERE fate = 'loaded'
),

-- All seven tables together: their columns, their rows' fates, and their staged text cell by cell.
declared (table_name, column_names) AS (VALUES
    ('customers', ['customer_id', 'full_name', 'email', 'phone', 'city', 'segment', 'created_at',
                   'is_active', 'deleted_at']),
    ('products', ['product_id', 'sku', 'product_name', 'category', 'brand', 'unit_price',
                  'unit_cost', 'created_at', 'is_active', 'deleted_at']),
    ('orders', ['order_id', 'customer_id', 'order_datetime', 'channel', 'currency',
                'current_status', 'is_active', 'deleted_at', 'order_total']),
    ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price',
                     'discount_rate', 'line_total']),
    ('payments', ['payment_id', 'order_id', 'payment_datetime', 'method', 'payment_status',
                  'amount', 'currency']),
    ('order_status_history', ['status_history_id', 'order_id', 'status', 'changed_at',
                              'changed_by', 'reason']),
    ('order_audit', ['audit_id', 'order_id', 'field_name', 'old_value', 'new_value', 'changed_at',
                     'changed_by'])
),
declared_columns AS (
    SELECT table_name, unnest(column_names) AS column_name,
        CAST(generate_subscripts(column_names, 1) AS INTEGER) AS column_no
    FROM declared
),
fates (table_name, row_no, id, raw_id, broken, fate, violations) AS (
    SELECT 'customers', row_no, customer_id, raw.customer_id, broken, fate, violations
    FROM fated_customers UNION ALL
    SELECT 'products', row_no, product_id, raw.product_id, broken, fate, violations
    FROM fated_products UNION ALL
    SELECT 'orders', row_no, order_id, raw.order_id, broken, fate, violations
    FROM fated_orders UNION ALL
    SELECT 'order_items', row_no, order_item_id, raw.order_item_id, broken, fate, violations
    FROM fated_items UNION ALL
    SELECT 'payments', row_no, payment_id, raw.payment_id, broken, fate, violations
    FROM fated_payments UNION ALL
    SELECT 'order_status_history', row_no, status_history_id, raw.status_history_id, broken, fate,
        violations
    FROM fated_history UNION ALL
    SELECT 'order_audit', row_no, audit_id, raw.audit_id, broken, fate, violations
    FROM fated_audit
),
core_totals AS (
    SELECT table_name, count(id) AS n_visible, CAST(coalesce(sum(id), 0) AS DECIMAL(38, 0)) AS id_sum
    FROM declared LEFT JOIN (FROM fates WHERE fate = 'loaded') USING (table_name)
    GROUP BY table_name
),
cells AS (
    SELECT 'customers' AS table_name, * FROM raw_customers
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no))) UNION ALL
    SELECT 'products', * FROM raw_products
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no))) UNION ALL
    SELECT 'orders', * FROM raw_orders
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no))) UNION ALL
    SELECT 'order_items', * FROM raw_order_items
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no))) UNION ALL
    SELECT 'payments', * FROM raw_payments
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no))) UNION ALL
    SELECT 'order_status_history', * FROM raw_order_status_history
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no))) UNION ALL
    SELECT 'order_audit', * FROM raw_order_audit
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
),
broken_cells AS (
    SELECT *
    FROM cells JOIN (
        SELECT table_name, row_no,
            split_part(rule, ':', 1) AS column_name, split_part(rule, ':', 2) AS rule_name
        FROM (SELECT table_name, row_no, unnest(broken) AS rule FROM fates)
    ) USING (table_name, row_no, column_name)
),

-- The delivered files, cut into quoted stretches, separators and plain text, then into fields.
file_tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (
        SELECT file_id,
            regexp_extract_all(body, '"(?:[^"]|"")*"|\r?\n|,|\r|[^",\r\n]+')
            || if(body = '' OR ends_with(body, chr(10)), [], [chr(10)]) AS tokens
        FROM (SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') AS body FROM export_files)
    )
),
file_fields AS (
    SELECT file_id, record_no,
        row_number() OVER (PARTITION BY file_id, record_no ORDER BY fields_before) AS field_no,
        string_agg(piece, '' ORDER BY token_no) AS field_value
    FROM (
        SELECT file_id, token_no,
            count(*) FILTER (token SIMILAR TO '\r?\n') OVER earlier AS record_no,
            count(*) FILTER (token SIMILAR TO ',|\r?\n') OVER earlier AS fields_before,
            CASE WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"')
                 WHEN token NOT SIMILAR TO ',|\r?\n' THEN token END AS piece
        FROM file_tokens
        WINDOW earlier AS (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    GROUP BY file_id, record_no, fields_before
),
file_records AS (
    SELECT file_id, record_no, count(*) AS n_fields FROM file_fields WHERE record_no > 0 GROUP BY ALL
),
file_verdicts AS (
    SELECT file_id, table_name, column_names, header,
        CASE WHEN column_names IS NULL THEN 'unknown_table'
             WHEN coalesce(content, '') IN ('', chr(65279)) THEN 'empty'
             WHEN len(regexp_extract_all(content, '"')) % 2 = 1 THEN 'open_quote'
             WHEN EXISTS (
                 FROM file_records r WHERE r.file_id = f.file_id AND n_fields <> len(column_names)
             ) THEN 'bad_field_count'
             ELSE 'ok' END AS verdict
    FROM export_files f
    LEFT JOIN declared USING (table_name)
    LEFT JOIN (
        SELECT file_id, list(lower(trim(field_value, ' ')) ORDER BY field_no) AS header
        FROM file_fields WHERE record_no = 0 GROUP BY file_id
    ) USING (file_id)
)
