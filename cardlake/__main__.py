from cardlake.cli import main

main()
